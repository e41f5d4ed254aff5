"""Landed snapshots: bronze records, CSV snapshot files and their read-back.

A landed record is one CSV line of one snapshot file together with its path,
record number and arrival time.  Bronze keeps every landed record as text, with
the ticker and download minute taken from the path, so nothing is lost before
the silver layer decides what is valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.paths import LANDING_FOLDER, snapshot_from_path, ticker_from_path
from barlake.schemas import BRONZE_COLUMNS, CSV_HEADER, CSV_TEXT_SCHEMA, RECORD_SCHEMA
from barlake.sources.tables import ANY_AGE, shared_listing


def conform_records(records: DataFrame) -> DataFrame:
    """Project landed records onto the declared record schema (text fields stay text)."""
    return records.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA.fields]
    )


def bronze_from_records(records: DataFrame) -> DataFrame:
    """Bronze rows: every landed record, with ticker and download minute from its path.

    Repeats, second header lines and invalid records all stay; text is kept as
    written and nulls stay null.
    """
    return records.select(
        ticker_from_path("source_file").alias("ticker"),
        F.col("source_file"),
        F.col("line_no").cast("int").alias("line_no"),
        snapshot_from_path("source_file").alias("snapshot_at"),
        "date",
        "close",
        "high",
        "low",
        "open",
        "volume",
    )


def _relative_snapshot_path(file_path) -> F.Column:
    """Decode a file URI and keep it from the landing folder on, as records store it."""
    decoded = F.try_url_decode(F.regexp_replace(file_path, r"\+", "%2B"))
    rel = F.regexp_extract(decoded, r"(" + LANDING_FOLDER + r"/[^/]*/[^/]*)$", 1)
    return F.when(rel != "", rel).otherwise(decoded)


def _snapshot_lines(raw: DataFrame) -> DataFrame:
    """Text fields of CSV lines with their file, its arrival, and the byte at which their split starts."""
    return raw.select(
        _relative_snapshot_path(F.col("_metadata.file_path")).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        *[F.col(c).cast("string").alias(c.lower()) for c in CSV_HEADER],
    )


def number_records(lines: DataFrame) -> DataFrame:
    """Landed records from snapshot lines: each gets its number after the header.

    A split is read in order by one task, so the split's start and the row's
    position give the order of lines however many splits a file has.
    """
    per_file = Window.partitionBy("source_file").orderBy("_block", "_pos")
    placed = lines.withColumn("_pos", F.monotonically_increasing_id())
    return conform_records(placed.withColumn("line_no", F.row_number().over(per_file).cast("int")))


def read_csv_snapshots(spark: SparkSession, paths, infer: bool = False) -> DataFrame:
    """Read landed CSV snapshot files as landed records.

    The schema is declared all-text and the header is checked against it, so a
    file whose columns come in another order fails the read instead of
    silently swapping open and close.  ``source_file`` is the path from the
    landing folder on, ``landed_at`` the file's modification time and
    ``line_no`` the record number after the header.
    """
    reader = spark.read.format("csv").option("header", True)
    if infer:
        # Inference costs an extra pass over every file; the result is cast back to text.
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(CSV_TEXT_SCHEMA).option("enforceSchema", False)
    with shared_listing(spark):
        return number_records(_snapshot_lines(reader.load(paths)))


def stream_csv_snapshots(spark: SparkSession, landing_root: str) -> DataFrame:
    """Lines of snapshot files as they land under ``landing_root``; number each batch with :func:`number_records`."""
    reader = spark.readStream.format("csv").options(**ANY_AGE).option("header", True).option("enforceSchema", False)
    return _snapshot_lines(reader.schema(CSV_TEXT_SCHEMA).load(snapshot_glob(landing_root)))


#: Where every snapshot file lies below a landing root.
SNAPSHOT_FILES = f"{LANDING_FOLDER}/*/*.csv"


def snapshot_glob(landing_root: str) -> str:
    """Pattern of every snapshot file under a landing root."""
    return f"{landing_root.rstrip('/')}/{SNAPSHOT_FILES}"


def read_csv_positional(spark: SparkSession, folder: str) -> DataFrame:
    """One ticker's snapshot files read without a header, as text fields ``_c0`` to ``_c5``."""
    schema = ", ".join(f"_c{i} string" for i in range(len(CSV_HEADER)))
    with shared_listing(spark):
        return spark.read.format("csv").schema(schema).option("header", False).load(folder)


def drop_header_rows(positional: DataFrame, first: str = "_c0") -> DataFrame:
    """Drop header and second-header lines: the first field null or the word 'Date'."""
    c = F.col(first)
    return positional.where(c.isNotNull() & (c != F.lit(CSV_HEADER[0])))


def read_snapshots_by_position(spark: SparkSession, landing_root: str) -> DataFrame:
    """Records of every snapshot file as text fields ``_c0`` to ``_c5``, whatever their headers say, with the ticker of their folder."""
    path = _relative_snapshot_path(F.col("_metadata.file_path"))
    return drop_header_rows(read_csv_positional(spark, snapshot_glob(landing_root)).select("*", ticker_from_path(path).alias("ticker")))
