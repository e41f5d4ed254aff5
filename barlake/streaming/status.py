"""Streaming market status: the latest bar per ticker as state, served after every batch.

The state is one row per ticker: the greatest (session, download rank) seen,
a streaming aggregation whose size grows with the number of tickers, not with
the records.  After each batch the served view is replaced with the tickers
on the latest session of all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import cleaning
from barlake.plans import batch
from barlake.schemas import BAR_COLUMNS, MEASURES
from barlake.sources import tables
from barlake.sources.landing import bronze_from_records
from barlake.streaming.feed import read_record_stream, replay

_ORDER = ["trade_date"] + cleaning.RANK_FIELDS


def latest_per_ticker(valid: DataFrame) -> DataFrame:
    """Per ticker, its newest session's winning record (works on streams and batches)."""
    best = F.max(F.struct(*[F.col(c) for c in _ORDER])).alias("best")
    return valid.groupBy("ticker").agg(best)


def served_rows(state: DataFrame) -> DataFrame:
    bars = state.select("ticker", *[F.col("best." + c).alias(c) for c in ["trade_date"] + MEASURES])
    newest = bars.agg(F.max("trade_date").alias("d")).select("d").scalar()
    return bars.where(F.col("trade_date") == newest).select(*BAR_COLUMNS)


def start_status(spark: SparkSession, landing_dir: str, view_path: str, checkpoint: str):
    valid = cleaning.valid_records(bronze_from_records(read_record_stream(spark, landing_dir)))

    def publish(state_df: DataFrame, batch_id: int) -> None:
        # The newest date and the rows both read the batch; kept, its state is evaluated once.
        kept = state_df.persist()
        try:
            tables.replace_table(served_rows(kept), view_path)
        finally:
            kept.unpersist()

    return (
        latest_per_ticker(valid)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )


def stream_market_status(spark: SparkSession, tables_dir: str, waves: int = 3, root: str | None = None) -> DataFrame:
    """Replay the landed records through the streaming status view; returns the view."""
    root = root or tables.new_work_dir(spark, "stream-status")
    landing, view, checkpoint = f"{root}/landing", f"{root}/market_status", f"{root}/_checkpoints/status"
    replay(
        spark,
        batch.landed_records(spark, tables_dir),
        landing,
        lambda: start_status(spark, landing, view, checkpoint),
        waves,
    )
    return tables.read_stored(spark, view).select(*BAR_COLUMNS)
