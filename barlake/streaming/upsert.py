"""Streaming silver upsert: merge each micro-batch into silver by ticker and session.

Each batch's valid records are merged with the stored bars of the tickers they
touch; a record replaces a stored bar only when it ranks higher (newer
download), so an old download that lands late never overwrites a newer one.
Replaying a batch after a failure merges the same records again, a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import cleaning
from barlake.plans import batch, layers
from barlake.schemas import LINEAGE_BAR_COLUMNS
from barlake.sources import tables
from barlake.sources.landing import bronze_from_records
from barlake.streaming.feed import read_record_stream, replay


def start_upsert(spark: SparkSession, landing_dir: str, store: layers.Store, checkpoint: str):
    valid = cleaning.valid_records(bronze_from_records(read_record_stream(spark, landing_dir)))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not tables.path_exists(spark, store.path("silver")):
            first = cleaning.latest_snapshot_wins(batch_df).select(*LINEAGE_BAR_COLUMNS)
            layers.write_layer(first, store, "silver", ["ticker", "trade_date"])
            return
        layers.merge_silver(spark, store, batch_df)

    return valid.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)


def stream_silver_upsert(spark: SparkSession, tables_dir: str, waves: int = 3, root: str | None = None) -> DataFrame:
    """Replay the landed records through the streaming upsert; returns silver."""
    store = layers.fresh_store(spark, "stream-upsert", root)
    landing, checkpoint = store.path("landing"), store.path("_checkpoints/upsert")
    replay(
        spark,
        batch.landed_records(spark, tables_dir),
        landing,
        lambda: start_upsert(spark, landing, store, checkpoint),
        waves,
    )
    return store.read(spark, "silver", LINEAGE_BAR_COLUMNS)
