"""Replaying recorded decisions on the bars that were known when each was made.

A decision made at time ``t`` saw, for its ticker, the bars of every download
made by ``t``: the ticker's *version* at ``t`` is its newest download minute
not after ``t``.  Decisions sharing a version share their bars, so indicators
are computed once per (ticker, version) that some decision needs.

To build those histories without pairing every record with every version,
each bar's versions are taken with the span of time in which they were current;
downloads that repeat a bar add none.  Versions are numbered per ticker, each interval is mapped to
the run of version numbers it covers, and only those are expanded.  The
output therefore holds exactly the rows of the needed histories; every step
is a shuffle by ticker or an equi-join on small lookup tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.operators import indicators, signals
from barlake.operators.cleaning import is_valid
from barlake.operators.versions import bar_versions
from barlake.plans import batch
from barlake.schemas import MEASURES

_SEP = "\u0001"


def decision_versions(decided: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each decision's version: its ticker's newest download minute at or before the decision."""
    events = decided.select(
        "ticker", F.col("decided_at").alias("t"), F.lit(0).alias("is_snap"),
        F.lit(None).cast("timestamp").alias("snap"), "trade_date", "decided_at", "signal",
    ).unionByName(
        snapshots.select(
            "ticker", F.col("snapshot_at").alias("t"), F.lit(1).alias("is_snap"),
            F.col("snapshot_at").alias("snap"), F.lit(None).cast("date").alias("trade_date"),
            F.lit(None).cast("timestamp").alias("decided_at"), F.lit(None).cast("string").alias("signal"),
        )
    )
    upto = (
        Window.partitionBy("ticker")
        .orderBy(F.col("t").asc(), F.col("is_snap").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.withColumn("version", F.last("snap", ignorenulls=True).over(upto))
        .where(F.col("is_snap") == 0)
        .select("ticker", "trade_date", "decided_at", "signal", "version")
    )


def version_numbers(needed: DataFrame) -> DataFrame:
    """Number each ticker's needed versions 1, 2, ... in time order."""
    w = Window.partitionBy("ticker").orderBy("version")
    return needed.select("ticker", "version").distinct().withColumn("k", F.dense_rank().over(w))


def first_version_from(snapshots: DataFrame, numbered: DataFrame) -> DataFrame:
    """For each download minute, the first needed version number at or after it."""
    events = snapshots.select(
        "ticker", F.col("snapshot_at").alias("t"), F.lit(0).alias("is_needed"), F.lit(None).cast("int").alias("k")
    ).unionByName(
        numbered.select("ticker", F.col("version").alias("t"), F.lit(1).alias("is_needed"), F.col("k").cast("int"))
    )
    downward = (
        Window.partitionBy("ticker")
        .orderBy(F.col("t").desc(), F.col("is_needed").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.withColumn("k_from", F.last("k", ignorenulls=True).over(downward))
        .where(F.col("is_needed") == 0)
        .select("ticker", F.col("t").alias("snapshot_at"), "k_from")
    )


def versioned_histories(typed: DataFrame, numbered: DataFrame) -> DataFrame:
    """Bars of every needed (ticker, version), keyed by a series id in ``ticker``.

    ``typed`` holds typed records; validity is decided in the aggregate so each
    record is parsed once.
    """
    snapshots = typed.where(F.col("snapshot_at").isNotNull()).select("ticker", "snapshot_at").distinct()
    starts = first_version_from(snapshots, numbered)
    last_k = numbered.groupBy("ticker").agg(F.max("k").alias("k_max"))
    spans = (
        bar_versions(typed)
        .join(starts.withColumnRenamed("snapshot_at", "known_from"), ["ticker", "known_from"], "inner")
        .join(starts.select("ticker", F.col("snapshot_at").alias("known_to"), F.col("k_from").alias("k_to")), ["ticker", "known_to"], "left")
        .join(last_k, "ticker", "inner")
        .withColumn("k_end", F.coalesce(F.col("k_to"), F.col("k_max") + 1) - 1)
        .where(F.col("k_from").isNotNull() & (F.col("k_from") <= F.col("k_end")))
    )
    expanded = spans.select(
        "ticker", "trade_date", *MEASURES, F.explode(F.sequence("k_from", "k_end")).alias("k")
    )
    return expanded.select(
        F.concat_ws(_SEP, "ticker", F.col("k").cast("string")).alias("ticker"),
        "trade_date",
        *MEASURES,
    )


def audit_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recorded decision checked against the rule replayed on the bars known then."""
    decided = batch.audit_latest_decisions(spark, tables_dir).where(F.col("decided_at").isNotNull())
    valid = batch.valid(spark, tables_dir)
    snapshots = valid.where(F.col("snapshot_at").isNotNull()).select("ticker", "snapshot_at").distinct()
    located = decision_versions(decided, snapshots)
    numbered = version_numbers(located.where(F.col("version").isNotNull()))
    histories = versioned_histories(batch.typed(spark, tables_dir), numbered)
    replayed = signals.signal_history(indicators.rule_inputs(histories)).select(
        F.col("ticker").alias("series"), "trade_date", F.col("signal").alias("replayed_signal")
    )
    keyed = located.join(numbered, ["ticker", "version"], "left").withColumn(
        "series", F.when(F.col("k").isNotNull(), F.concat_ws(_SEP, "ticker", F.col("k").cast("string")))
    )
    out = keyed.join(replayed, ["series", "trade_date"], "left")
    rec, rep = F.col("signal"), F.col("replayed_signal")
    return out.select(
        "ticker",
        "trade_date",
        "decided_at",
        rec.alias("recorded_signal"),
        rep.alias("replayed_signal"),
        F.when(rec.isNotNull() & rep.isNotNull(), rec == rep).alias("matches"),
    )


def audit_replay_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many download versions the replay of each ticker's decisions needs, to size it."""
    decided = batch.audit_latest_decisions(spark, tables_dir).where(F.col("decided_at").isNotNull())
    snapshots = batch.valid(spark, tables_dir).where(F.col("snapshot_at").isNotNull()).select("ticker", "snapshot_at").distinct()
    return decision_versions(decided, snapshots).groupBy("ticker").agg(F.count_distinct("version").alias("versions"))


def newest_known_inputs(histories: DataFrame, period: int = 21) -> DataFrame:
    """What the rule reads of the newest bar of each history, and nothing of the bars before it.

    A history's bars, at most one a session, are packed in date order and folded once, so no row is made for values that
    nobody reads and no Python is needed for the exponential mean.
    """
    packed = histories.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("trade_date", "close", "volume"))).alias("bars"))
    bars, last = F.col("bars"), F.element_at("bars", -1)
    before = F.try_element_at("bars", F.lit(-2))["close"]
    volumes = F.filter(F.slice("bars", F.greatest(F.size("bars") - (period - 1), F.lit(1)), period)["volume"], lambda v: v.isNotNull())
    total = F.aggregate(volumes, F.lit(0.0), lambda acc, v: acc + v)
    ema = F.aggregate(bars["close"], bars[0]["close"], lambda acc, c: acc + (c - acc) * (2 / (period + 1)))
    return packed.select(
        "ticker",
        last["trade_date"].alias("trade_date"),
        last["close"].alias("close"),
        last["volume"].alias("volume"),
        ((F.try_divide(last["close"], before) - 1) * 100).alias("return_pct"),
        F.try_divide(total, F.size(volumes)).alias("avg_volume_21"),
        ema.alias("ema_21"),
    )


def decide_after_each_download(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decision on the newest bar after every download, with only the bars known then, beside today's label of that bar.

    Shows how the rule does without hindsight, and which signals later revisions have changed.
    """
    typed = batch.typed(spark, tables_dir)
    downloads = typed.where(is_valid() & F.col("snapshot_at").isNotNull()).select("ticker", F.col("snapshot_at").alias("version"))
    numbered = version_numbers(downloads)
    newest = newest_known_inputs(versioned_histories(typed, numbered))
    decided = newest.select(F.col("ticker").alias("series"), "trade_date", F.col("close").alias("execution_price"), signals.classify_signal().alias("signal"))
    keyed = numbered.select("ticker", F.col("version").alias("snapshot_at"), F.concat_ws(_SEP, "ticker", F.col("k").cast("string")).alias("series"))
    current = batch.signal_history(spark, tables_dir).select("ticker", "trade_date", F.col("signal").alias("current_signal"))
    return keyed.join(decided, "series").join(current, ["ticker", "trade_date"], "left").select(
        "ticker", "snapshot_at", "trade_date", "execution_price", "signal", "current_signal",
        (~F.col("signal").eqNullSafe(F.col("current_signal"))).alias("changed"),
    )
