"""A store that grows by its own refreshes, without a table of landed records beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.paths import snapshot_stamp
from barlake.operators.universe import requested_tickers
from barlake.plans import layers
from barlake.plans.clock import epoch_seconds, instant, utc_date
from barlake.schemas import GOLD_COLUMNS, RECORD_SCHEMA
from barlake.sources import tables
from barlake.sources.landing import read_csv_snapshots, snapshot_glob
from barlake.sources.provider import fetch_daily_bars
from barlake.sources.snapshots import write_csv_snapshots

QUARTERLY = ("2024-04-01 18:30:00", "2024-07-01 18:30:00", "2024-10-01 18:30:00", "2025-01-02 18:30:00")


def refresh_store(spark: SparkSession, store: layers.Store, provider: DataFrame, requested: DataFrame, now) -> None:
    """Download the requested tickers and every one that the store has files of, then rebuild its layers from all files.

    A ticker that the provider does not know gets no file, so it is not tried again unless it is requested again.
    """
    universe = layers.stored_tickers(spark, store).unionByName(requested).distinct()
    write_csv_snapshots(fetch_daily_bars(provider, universe, utc_date(now)), store.landing, snapshot_stamp(epoch_seconds(now)))
    files = snapshot_glob(store.landing)
    records = read_csv_snapshots(spark, files) if tables.path_matches(spark, files) else spark.createDataFrame([], RECORD_SCHEMA)
    layers.write_bronze(records, store)
    layers.build_models(spark, store)


def repeated_refreshes(spark: SparkSession, tables_dir: str, runs=QUARTERLY, root: str | None = None) -> DataFrame:
    """Gold of a store that starts empty, after one refresh at each of ``runs`` with what was requested since the one before."""
    store = layers.fresh_store(spark, "refreshes", root)
    provider = tables.read_landed(spark, tables_dir, "provider_bars")
    log, since = tables.read_landed(spark, tables_dir, "ticker_requests"), F.lit(True)
    for now in runs:
        new = log.where(since & (F.col("requested_at") <= instant(now)))
        refresh_store(spark, store, provider, requested_tickers(new), now)
        since = F.col("requested_at") > instant(now)
    return store.read(spark, "gold", GOLD_COLUMNS)
