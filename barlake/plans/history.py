"""The stored history of every bar: each version with the time in which it was current.

Any past state of the bars is a filter on this table, so time travel costs a scan
of the versions instead of a replay of every download.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators.cleaning import typed_records
from barlake.operators.versions import bar_versions, bars_at
from barlake.plans import batch, layers
from barlake.plans.clock import instant
from barlake.schemas import BRONZE_COLUMNS, VERSION_COLUMNS

_ORDER = ["ticker", "trade_date", "known_from"]


def write_versions(bronze: DataFrame, store: layers.Store) -> None:
    """Replace the version table with the history that ``bronze`` holds."""
    layers.write_layer(bar_versions(typed_records(bronze)), store, "versions", _ORDER)


def refresh_versions(spark: SparkSession, store: layers.Store, touched: DataFrame) -> None:
    """Bring the history of the ``touched`` tickers up to date with stored bronze; other tickers' files stay as they are.

    A download that comes late can split a version that was merged before, so a ticker's versions are made anew from
    its own bronze folder, never patched.
    """
    layers.finish_swaps(spark, store, "versions")
    bronze = layers.of_tickers(store.read(spark, "bronze", [*BRONZE_COLUMNS, layers.PART]), touched)
    layers.rewrite_tickers(bar_versions(typed_records(bronze)), store, "versions", _ORDER)


def stored_bars_as_of(spark: SparkSession, store: layers.Store, as_of) -> DataFrame:
    """The bars as they were known at ``as_of``, from the version table."""
    return bars_at(store.read(spark, "versions", VERSION_COLUMNS), instant(as_of))


def bar_version_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store every version of every bar with the time in which it was current, and return the table."""
    store = layers.fresh_store(spark, "versions", root)
    write_versions(batch.bronze(spark, tables_dir), store)
    return store.read(spark, "versions", VERSION_COLUMNS)
