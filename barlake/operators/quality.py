"""Feed-quality checks and data tests over the landed records and the layers.

Counts are two-level aggregates: records are first combined per file and line
(copies of a file delivered twice collapse there, map-side), then per file or
ticker, so no single hot ticker or file is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_ticker(bronze: DataFrame) -> DataFrame:
    """Bronze rows per ticker, junk lines and repeats included."""
    return bronze.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per column: how many nulls it holds and whether that is zero."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], columns, "column_name", "failures")
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def not_null_checks(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """The data tests: nulls in silver's date, ticker and close and gold's date and ticker."""
    return null_counts(silver, "silver_bars", ["trade_date", "ticker", "close"]).unionByName(
        null_counts(gold, "gold_performance", ["trade_date", "ticker"])
    )


def snapshot_catalog(records: DataFrame) -> DataFrame:
    """Every landed snapshot file with its lineage, deliveries and record counts.

    Records equal in source_file and line_no are copies of one delivery, so a
    first aggregate per line keeps one copy and counts the copies; a second
    one per file does the rest.  Both combine map-side.
    """
    from barlake.functions.parsing import parse_date_text, parse_number_text
    from barlake.functions.paths import snapshot_from_path, ticker_from_path

    per_line = records.groupBy("source_file", "line_no").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("copies"),
        F.max("date").alias("date"),
        F.max("close").alias("close"),
    )
    day = parse_date_text("date")
    valid = day.isNotNull() & parse_number_text("close").isNotNull()
    lines = per_line.select(
        "source_file",
        "line_no",
        "landed_at",
        "copies",
        valid.alias("valid"),
        F.when(valid, day).alias("trade_date"),
    )
    per_file = lines.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("valid")).alias("valid_records"),
        F.sum(F.when(F.col("line_no") == 1, F.col("copies")).otherwise(0)).cast("bigint").alias("deliveries"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    snapshot_at = snapshot_from_path("source_file")
    delay = F.floor(
        (F.unix_micros("landed_at") - F.unix_micros(snapshot_at)) / F.lit(1000000)
    ).cast("bigint")
    return per_file.select(
        "source_file",
        ticker_from_path("source_file").alias("ticker"),
        snapshot_at.alias("snapshot_at"),
        "landed_at",
        "records",
        "valid_records",
        "deliveries",
        "first_date",
        "last_date",
        delay.alias("land_delay_s"),
    )


def rejection_summary(rejected: DataFrame) -> DataFrame:
    """Quarantined records and distinct files per ticker and reason."""
    per_file = rejected.groupBy("ticker", "reason", "source_file").agg(
        F.count(F.lit(1)).alias("records")
    )
    return per_file.groupBy("ticker", "reason").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("files"),
    )


def approx_distinct_bar_keys(typed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact valid-record count and a HyperLogLog++ estimate of distinct sessions.

    ``typed`` holds typed records; validity is counted, not filtered, so
    every record is parsed once.  With ``rsd = 0.005`` the estimate lies within 2% of the true count with
    well over 95% probability, at a fixed sketch size per task.
    """
    valid = F.col("trade_date").isNotNull() & F.col("close").isNotNull()
    return typed.agg(
        F.count_if(valid).alias("valid_records"),
        F.approx_count_distinct(F.when(valid, F.struct("ticker", "trade_date")), rsd)
        .cast("double")
        .alias("distinct_keys_est"),
    )


def landed_tickers(bronze: DataFrame) -> DataFrame:
    """Distinct tickers that have at least one landed record (combined map-side)."""
    return bronze.select("ticker").distinct()


def empty_ticker_folders(landing_dirs: DataFrame, bronze: DataFrame) -> DataFrame:
    """Landing folders whose name matches no ticker with landed files (exact match)."""
    known = landed_tickers(bronze).withColumnRenamed("ticker", "dir_name")
    return landing_dirs.select("dir_name", "created_at").join(known, "dir_name", "left_anti")


def provider_revisions(bars: DataFrame, provider_bars: DataFrame, suffix: str = ".SA") -> DataFrame:
    """How far the provider's current history has moved from the landed bars, per ticker.

    Each landed bar is matched with the provider's rows of the same symbol and
    session (NaN prices ignored; a repeated provider day counts once per
    distinct close).  ``sessions`` counts landed bars with a provider close,
    ``revised_sessions`` those where some provider close differs from the
    landed one by more than one part in a billion, and ``max_change_pct`` the
    largest absolute percent change.  The provider side is reduced to one row
    per (symbol, session, close) before the join.
    """
    closes = (
        provider_bars.where(F.col("close").isNotNull() & ~F.isnan("close"))
        .select("symbol", F.col("bar_date").alias("trade_date"), F.col("close").alias("provider_close"))
        .distinct()
    )
    keyed = bars.select(
        "ticker", "trade_date", "close", F.concat(F.col("ticker"), F.lit(suffix)).alias("symbol")
    )
    matched = keyed.join(closes, ["symbol", "trade_date"], "inner")
    change = F.abs(F.try_divide(F.col("provider_close"), F.col("close")) - 1) * 100
    per_session = matched.groupBy("ticker", "trade_date").agg(
        F.max(
            F.when(F.abs(F.col("provider_close") - F.col("close")) > F.abs(F.col("close")) * 1e-9, 1).otherwise(0)
        ).alias("revised"),
        F.max(change).alias("change_pct"),
    )
    return per_session.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("revised").cast("bigint").alias("revised_sessions"),
        F.max("change_pct").alias("max_change_pct"),
    )
