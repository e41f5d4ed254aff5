"""Feeding landed records to the streaming jobs and running them to completion.

:func:`land_record_files` writes landed records as record files into a
landing folder, in arrival (``landed_at``) order split into waves: each wave is
its own write, so the file source sees waves in arrival order.  This is how a
backfill replays history through the streams.  :func:`run_available` runs a
query on everything landed so far (``availableNow``) and stops; calling it
after each wave restarts the query from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barlake.schemas import RECORD_SCHEMA
from barlake.sources import tables


def wave_bounds(records: DataFrame, waves: int) -> list[float]:
    """Arrival-time cut points (epoch seconds) splitting records into ``waves``."""
    if waves <= 1:
        return []
    probs = [i / waves for i in range(1, waves)]
    cuts = records.select(F.unix_micros("landed_at").cast("double").alias("t")).approxQuantile("t", probs, 0.001)
    return sorted(set(cuts))


def land_record_files(records: DataFrame, landing_dir: str, lower: float | None, upper: float | None, wave: int) -> str:
    """Write the records with ``lower <= landed_at < upper`` (epoch micros) as one wave."""
    t = F.unix_micros("landed_at").cast("double")
    part = records
    if lower is not None:
        part = part.where(t >= F.lit(lower))
    if upper is not None:
        part = part.where(t < F.lit(upper))
    path = f"{landing_dir.rstrip('/')}/wave-{wave:05d}"
    part.select(*RECORD_SCHEMA.names).write.options(**tables.PLAIN_MEASURES).mode("errorifexists").parquet(path)
    return path


def read_record_stream(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """Landed record files as a stream, with the declared record schema."""
    reader = spark.readStream.schema(RECORD_SCHEMA).options(**tables.ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.option("recursiveFileLookup", True).parquet(landing_dir)


def run_available(writer: DataStreamWriter) -> None:
    """Run a stream over everything available now, then stop."""
    # Each batch lists its files again, so this holds until the last one.
    with tables.shared_listing(SparkSession.active()):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def replay(
    spark: SparkSession,
    records: DataFrame,
    landing_dir: str,
    start: Callable[[], DataStreamWriter],
    waves: int = 3,
) -> None:
    """Land records wave by wave in arrival order, restarting the stream after each."""
    cuts = wave_bounds(records, waves)
    bounds = [None] + cuts + [None]
    for i in range(len(bounds) - 1):
        land_record_files(records, landing_dir, bounds[i], bounds[i + 1], i)
        run_available(start())
