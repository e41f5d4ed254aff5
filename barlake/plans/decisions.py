"""Decision jobs: decide on each ticker's newest bar and keep the audit.

The audit is an append-only table in its historical text form (dates and
times as text).  Appending adds files and never rewrites earlier ones, so a
rerun appends the same decisions again, as reruns always have; pass
``skip_recorded=True`` to append only decisions whose ticker and session the
audit does not hold yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import market, signals
from barlake.plans import batch, layers
from barlake.plans.clock import instant, utc_text
from barlake.schemas import AUDIT_TEXT_SCHEMA, DECISION_SCHEMA
from barlake.sources import tables

DEFAULT_DECIDED_AT = "2025-01-02 21:00:00"


def decide_latest(inputs: DataFrame, decided_at) -> DataFrame:
    """One decision per ticker on its newest bar, stale tickers included."""
    return signals.decision_records(market.latest_bar(inputs), instant(decided_at))


def append_decisions(
    decisions: DataFrame, audit_path: str, decided_at, fmt: str = tables.DEFAULT_FORMAT, skip_recorded: bool = False
) -> None:
    """Append decisions to the audit table in its stored text form."""
    rows = signals.audit_text_rows(decisions, utc_text(decided_at))
    if skip_recorded and tables.path_exists(decisions.sparkSession, audit_path):
        recorded = tables.read_stored(decisions.sparkSession, audit_path, fmt).select("ticker", "trade_date")
        rows = rows.join(recorded, ["ticker", "trade_date"], "left_anti")
    tables.append_table(rows, audit_path, fmt)


def read_audit(spark: SparkSession, audit_path: str, fmt: str = tables.DEFAULT_FORMAT) -> DataFrame:
    return tables.read_stored(spark, audit_path, fmt, AUDIT_TEXT_SCHEMA)


def adopt_audit(spark: SparkSession, tables_dir: str, audit_path: str) -> None:
    """Start an audit table at ``audit_path`` with the landed audit rows as they are; one that exists holds them already."""
    if tables.path_exists(spark, audit_path):
        return
    existing = tables.read_landed(spark, tables_dir, "decision_log")
    tables.append_table(existing.select(*AUDIT_TEXT_SCHEMA.names), audit_path)


def latest_decisions(spark: SparkSession, tables_dir: str, decided_at=DEFAULT_DECIDED_AT) -> DataFrame:
    """Decide on every ticker's newest bar (mean volume and EMA over its whole history)."""
    return decide_latest(batch.rule_inputs(spark, tables_dir), decided_at)


def record_latest_decisions(
    spark: SparkSession, tables_dir: str, decided_at=DEFAULT_DECIDED_AT, root: str | None = None
) -> DataFrame:
    """Decide on every ticker's newest bar, append the decisions to the audit and return them.

    The run's decisions are stored first, so what is returned is what the audit got, computed once.
    """
    store = layers.fresh_store(spark, "audit", root)
    path, audit = store.path("decisions"), store.path("audit")
    tables.replace_table(latest_decisions(spark, tables_dir, decided_at), path)
    made = tables.read_stored(spark, path, schema=DECISION_SCHEMA)
    adopt_audit(spark, tables_dir, audit)
    append_decisions(made, audit, decided_at)
    return made


def append_decision_audit(
    spark: SparkSession, tables_dir: str, decided_at=DEFAULT_DECIDED_AT, root: str | None = None
) -> DataFrame:
    """The audit after one run's append: earlier rows unchanged plus this run's decisions."""
    store = layers.fresh_store(spark, "audit", root)
    audit = store.path("audit")
    adopt_audit(spark, tables_dir, audit)
    append_decisions(latest_decisions(spark, tables_dir, decided_at), audit, decided_at)
    return read_audit(spark, audit)


def market_close_run(
    spark: SparkSession,
    tables_dir: str,
    now=layers.DEFAULT_NOW,
    decided_at=DEFAULT_DECIDED_AT,
    root: str | None = None,
) -> DataFrame:
    """The market-close event: download, bronze, models, then a decision per ticker.

    New snapshot files go through bronze before the models are rebuilt, and
    the decisions are appended to the audit.  Returns the run's decisions, read
    from the stored decision inputs.
    """
    store = layers.fresh_store(spark, "close", root)
    layers.land_downloads(spark, tables_dir, store, now)
    layers.write_bronze(layers.all_records(spark, tables_dir, store), store)
    layers.build_models(spark, store, with_inputs=True)
    decisions = decide_latest(layers.read_inputs(spark, store), decided_at)
    audit = store.path("audit")
    adopt_audit(spark, tables_dir, audit)
    append_decisions(decisions, audit, decided_at)
    return decisions
