"""Streaming bronze load: each landed record once, surviving restarts.

A record is its file and its number in it.  Every micro-batch adds only records
that bronze does not hold yet, so a second delivery of a file, whenever it comes,
adds nothing, and a file of any age is loaded when it arrives.  A batch
that is run again after a failure adds what the first attempt did not.  Bronze is the
table that the batch layers read, with a folder for each ticker, and a batch is compared
only with the folders of its own tickers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from barlake.functions.parsing import parse_number_text
from barlake.plans import batch, layers
from barlake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, MEASURES
from barlake.sources import tables
from barlake.sources.landing import bronze_from_records, number_records, stream_csv_snapshots
from barlake.streaming.feed import read_record_stream, replay, run_available

RECORD_KEY = ["source_file", "line_no"]


def append_new_records(records: DataFrame, bronze_path: str) -> None:
    """Append the records whose file and number bronze does not hold."""
    spark = records.sparkSession
    rows = bronze_from_records(records).dropDuplicates(RECORD_KEY)
    if tables.path_exists(spark, bronze_path):
        stored = tables.read_stored(spark, bronze_path, schema=layers.stored_schema("bronze"))
        held = layers.of_tickers(stored, rows).select(*RECORD_KEY)
        rows = rows.join(held, RECORD_KEY, "left_anti")
    tables.append_table(layers.with_folder(rows.select(*BRONZE_COLUMNS)), bronze_path, partition_by=[layers.PART])


def _ingest(stream: DataFrame, records: Callable[[DataFrame], DataFrame], bronze_path: str, checkpoint: str) -> DataStreamWriter:
    def load(batch_df: DataFrame, batch_id: int) -> None:
        append_new_records(records(batch_df), bronze_path)

    return stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)


def start_ingest(spark: SparkSession, landing_dir: str, bronze_path: str, checkpoint: str) -> DataStreamWriter:
    """Load landed record files into bronze."""
    return _ingest(read_record_stream(spark, landing_dir), lambda rows: rows, bronze_path, checkpoint)


def start_snapshot_ingest(spark: SparkSession, landing_root: str, bronze_path: str, checkpoint: str) -> DataStreamWriter:
    """Load CSV snapshot files into bronze as they land."""
    return _ingest(stream_csv_snapshots(spark, landing_root), number_records, bronze_path, checkpoint)


def stream_ingest(spark: SparkSession, tables_dir: str, waves: int = 3, root: str | None = None) -> DataFrame:
    """Replay the landed records through the streaming load; returns bronze."""
    root = root or tables.new_work_dir(spark, "stream-ingest")
    landing, bronze_path, checkpoint = f"{root}/landing", f"{root}/bronze", f"{root}/_checkpoints/ingest"
    replay(
        spark,
        batch.landed_records(spark, tables_dir),
        landing,
        lambda: start_ingest(spark, landing, bronze_path, checkpoint),
        waves,
    )
    return tables.read_stored(spark, bronze_path, schema=BRONZE_SCHEMA).select(*BRONZE_COLUMNS)


def stream_snapshot_files(spark: SparkSession, tables_dir: str, now=layers.DEFAULT_NOW, root: str | None = None) -> DataFrame:
    """Bronze after the snapshot files of a new download have joined it by stream, with prices and volume as numbers."""
    root = root or tables.new_work_dir(spark, "stream-snapshots")
    stream_ingest(spark, tables_dir, root=root)
    downloads = layers.Store(f"{root}/downloads")
    layers.land_downloads(spark, tables_dir, downloads, now)
    run_available(start_snapshot_ingest(spark, downloads.landing, f"{root}/bronze", f"{root}/_checkpoints/snapshots"))
    bronze = layers.read_bronze(spark, layers.Store(root))
    return bronze.withColumns({m: parse_number_text(m) for m in MEASURES})
