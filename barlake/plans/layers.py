"""Jobs that write the layered store: bronze, silver, quarantine, gold, inputs.

A :class:`Store` is one root folder.  Every layer is replaced as a whole
through :func:`barlake.sources.tables.replace_table` (write beside, then swap),
so a failure in any layer leaves the earlier tables readable.  Bronze, silver
and gold are partitioned by ticker: the hash of a ticker names its folder, so
the number of folders and files is bounded however many tickers there are, and
a folder can be rewritten alone (:func:`merge_silver_bars`,
:func:`incremental_gold_refresh`).  Merges filter by the partition column to
read only the folders of the tickers they touch.
"""

from __future__ import annotations

import uuid
import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barlake.operators import cleaning, indicators, market, quality, requests, signals, universe
from barlake.plans import batch
from barlake.plans.clock import epoch_seconds, instant, utc_date
from barlake.functions.parsing import parse_date_text, parse_integer_text, parse_number_text
from barlake.functions.paths import snapshot_stamp
from barlake.functions.symbols import normalize_symbol_text
from barlake.schemas import (
    BAR_COLUMNS,
    BRONZE_COLUMNS,
    BRONZE_SCHEMA,
    DECISION_INPUT_COLUMNS,
    FETCHED_SCHEMA,
    GOLD_COLUMNS,
    GOLD_SCHEMA,
    LINEAGE_BAR_COLUMNS,
    LINEAGE_BAR_SCHEMA,
    MEASURES,
    QUARANTINE_SCHEMA,
    STORED_INPUT_SCHEMA,
    VERSION_SCHEMA,
)
from barlake.sources import tables
from barlake.sources.landing import SNAPSHOT_FILES, bronze_from_records, read_csv_snapshots, read_snapshots_by_position, snapshot_glob
from barlake.sources.provider import fetch_daily_bars
from barlake.sources.snapshots import write_csv_snapshots

PART = "part_ticker"
#: Folders that the tickers of a layer are dealt out to.
FOLDERS = 256
DEFAULT_NOW = "2025-01-02 18:30:00"
DEFAULT_CUTOFF = "2024-07-01 00:00:00"

# Declared, so that a layer without rows, which has no files, can still be read.
LAYER_SCHEMAS = {
    "bronze": BRONZE_SCHEMA,
    "silver": LINEAGE_BAR_SCHEMA,
    "gold": GOLD_SCHEMA,
    "inputs": STORED_INPUT_SCHEMA,
    "versions": VERSION_SCHEMA,
}


def stored_schema(layer: str) -> StructType:
    """Columns of a layer's files and folders."""
    return StructType([*LAYER_SCHEMAS[layer].fields, StructField(PART, StringType())])


@dataclass(frozen=True)
class Store:
    """Folder layout of one layered store."""

    root: str
    fmt: str = tables.DEFAULT_FORMAT

    def path(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    @property
    def landing(self) -> str:
        return self.path("landing")

    def read(self, spark: SparkSession, layer: str, columns: list[str]) -> DataFrame:
        """A layer's rows.  Filters on ``PART``, the folder of a ticker, prune folders; select it with the columns."""
        return tables.read_stored(spark, self.path(layer), self.fmt, stored_schema(layer)).select(*columns)


def fresh_store(spark: SparkSession, label: str, root: str | None = None) -> Store:
    return Store(root or tables.new_work_dir(spark, label))


def folder_of(ticker) -> F.Column:
    """Name of the folder that a ticker's rows are stored in, together with those of other tickers of the same hash."""
    return F.pmod(F.crc32(ticker), F.lit(FOLDERS)).cast("string")


def with_folder(df: DataFrame) -> DataFrame:
    """Rows with the column that deals them out to folders by ticker."""
    return df.withColumn(PART, folder_of(F.col("ticker")))


def write_layer(df: DataFrame, store: Store, layer: str, sort_by: list[str]) -> None:
    tables.replace_table(with_folder(df), store.path(layer), store.fmt, [PART], sort_by)


# -- bronze ----------------------------------------------------------------------

def write_bronze(records: DataFrame, store: Store) -> DataFrame:
    """Replace bronze with every landed record; returns rows per ticker.

    The input is resolved into a staging folder before the old table is
    touched, and a failed read fails the job with the old table in place.
    """
    write_layer(bronze_from_records(records), store, "bronze", ["ticker", "source_file", "line_no"])
    return quality.count_by_ticker(read_bronze(records.sparkSession, store))


def read_bronze(spark: SparkSession, store: Store) -> DataFrame:
    return store.read(spark, "bronze", BRONZE_COLUMNS)


def load_bronze(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load bronze from the landed records; returns the table. The rows per ticker are kept beside it as ``bronze_counts``."""
    store = fresh_store(spark, "bronze", root)
    counts = write_bronze(batch.landed_records(spark, tables_dir), store)
    tables.replace_table(counts, store.path("bronze_counts"), store.fmt)
    return read_bronze(spark, store)


def register_bronze_table(
    spark: SparkSession, tables_dir: str, name: str = "bronze_prices", root: str | None = None
) -> DataFrame:
    """Publish stored bronze files as a named table (no copy) and read it back by name.

    Where the name exists, bronze is replaced in the place that it shows, so the name need not change.
    """
    shown = tables.table_location(spark, name) or ""
    if root is None and shown.endswith("/bronze"):
        root = shown.removesuffix("/bronze")
    store = fresh_store(spark, "bronze", root)
    write_bronze(batch.landed_records(spark, tables_dir), store)
    ddl = BRONZE_SCHEMA.toDDL() + f", {PART} STRING"
    tables.register_external_table(spark, name, store.path("bronze"), store.fmt, ddl, [PART])
    return spark.table(name).select(*BRONZE_COLUMNS)


def ticker_folder(spark: SparkSession, store: Store, layer: str, ticker: str) -> str:
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return f"{store.path(layer)}/{PART}={utils.escapePathName(ticker)}"


def register_ticker_table(
    spark: SparkSession,
    tables_dir: str,
    namespace: str = "market",
    ticker: str = "QBRX11",
    root: str | None = None,
) -> DataFrame:
    """Create a namespace and publish one ticker's bronze folder in it as a table.

    Only that ticker's records are read and written. What the namespace then holds is kept beside bronze as ``namespace_tables``.
    """
    store = fresh_store(spark, "bronze", root)
    own_folder = bronze_from_records(batch.ticker_records(spark, tables_dir, ticker)).withColumn(PART, F.col("ticker"))
    tables.replace_table(own_folder, store.path("bronze"), store.fmt, [PART], ["source_file", "line_no"])
    tables.create_namespace(spark, namespace)
    # The catalog ignores case; tickers that differ only in it get names of their own.
    own = "" if ticker == ticker.upper() else f"_{zlib.crc32(ticker.encode()):08x}"
    name = f"{namespace}.`{ticker.lower()}_bronze{own}`"
    folder = ticker_folder(spark, store, "bronze", ticker)
    found = tables.path_exists(spark, folder)
    if found:
        tables.register_external_table(spark, name, folder, store.fmt, BRONZE_SCHEMA.toDDL())
    tables.replace_table(tables.list_tables(spark, namespace), store.path("namespace_tables"), store.fmt)
    return spark.table(name).select(*BRONZE_COLUMNS) if found else spark.createDataFrame([], BRONZE_SCHEMA)


# -- silver, quarantine, gold, inputs ----------------------------------------------

def build_silver(spark: SparkSession, store: Store, dedup: str = "latest") -> None:
    """Rebuild silver and the quarantine beside it from stored bronze.

    ``dedup='latest'`` keeps one bar per ticker and session (newest download);
    ``'exact'`` drops only rows equal in all seven columns.
    """
    bronze = read_bronze(spark, store)
    if dedup == "latest":
        silver = cleaning.latest_snapshot_wins(cleaning.typed_records(bronze)).select(*LINEAGE_BAR_COLUMNS)
    elif dedup == "exact":
        silver = cleaning.silver_bars(bronze)
    else:
        raise ValueError(f"unknown dedup policy {dedup!r}")
    write_layer(silver, store, "silver", ["ticker", "trade_date"])
    # Rejected records are few; one unpartitioned table beside silver.
    tables.replace_table(
        cleaning.rejected_rows(bronze), store.path("quarantine"), store.fmt, None, ["ticker", "source_file", "line_no"]
    )


def build_models(
    spark: SparkSession, store: Store, dedup: str = "latest", with_inputs: bool = False
) -> DataFrame:
    """Rebuild silver, quarantine and gold from stored bronze; returns gold.

    The decision-input table that the rule reads is written when ``with_inputs`` is set.
    """
    build_silver(spark, store, dedup)
    bars = store.read(spark, "silver", BAR_COLUMNS)
    write_layer(indicators.gold_performance(bars), store, "gold", ["ticker", "trade_date"])
    if with_inputs:
        write_layer(indicators.stored_inputs(bars), store, "inputs", ["ticker", "trade_date"])
    return store.read(spark, "gold", GOLD_COLUMNS)


def read_inputs(spark: SparkSession, store: Store) -> DataFrame:
    return store.read(spark, "inputs", DECISION_INPUT_COLUMNS)


# -- market reads from the stored layers -------------------------------------------

def stored_market_status(spark: SparkSession, store: Store) -> DataFrame:
    """All gold rows on the latest session, as ``batch.market_status`` gives them, without parsing the landed text again."""
    return market.market_status(store.read(spark, "gold", GOLD_COLUMNS))


def stored_ticker_history(spark: SparkSession, store: Store, symbol: str) -> DataFrame:
    """One ticker's numbered gold rows; only the folder that holds it is read."""
    ticker = F.lit(normalize_symbol_text(symbol))
    own = store.read(spark, "gold", [*GOLD_COLUMNS, PART]).where((F.col(PART) == folder_of(ticker)) & (F.col("ticker") == ticker))
    return market.with_sequence(own.select(*GOLD_COLUMNS))


def stored_market_board(spark: SparkSession, store: Store) -> DataFrame:
    """Price and signal of every ticker on the latest session, from the stored decision inputs."""
    return market.market_board(market.on_latest_date(signals.signal_history(read_inputs(spark, store))))


# -- single layers ---------------------------------------------------------------

def _stored_model(spark: SparkSession, rows: DataFrame, layer: str, columns: list[str], label: str, root: str | None) -> DataFrame:
    """Replace one layer as a whole and read it back."""
    store = fresh_store(spark, label, root)
    write_layer(rows, store, layer, ["ticker", "trade_date"])
    return store.read(spark, layer, columns)


def store_silver(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The silver table, built from stored bronze: valid records typed, exact repeats dropped."""
    store = fresh_store(spark, "silver", root)
    write_bronze(batch.landed_records(spark, tables_dir), store)
    return _stored_model(spark, cleaning.silver_bars(read_bronze(spark, store)), "silver", BAR_COLUMNS, "silver", store.root)


def store_gold(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The gold table: every bar with its return and 7-bar mean."""
    return _stored_model(spark, batch.gold_performance(spark, tables_dir), "gold", GOLD_COLUMNS, "gold", root)


def preview_gold(spark: SparkSession, tables_dir: str, n: int = 5, root: str | None = None) -> DataFrame:
    """A few rows of the stored gold table, to see that it can be read."""
    return tables.preview_table(store_gold(spark, tables_dir, root), n)


def store_inputs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The decision-input table that the rule reads."""
    return _stored_model(spark, indicators.stored_inputs(batch.bars(spark, tables_dir)), "inputs", DECISION_INPUT_COLUMNS, "inputs", root)


def silver_quarantine_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The quarantine table as the layer build stores it beside silver, to check the write path."""
    store = fresh_store(spark, "quarantine", root)
    write_bronze(batch.landed_records(spark, tables_dir), store)
    build_silver(spark, store)
    return tables.read_stored(spark, store.path("quarantine"), store.fmt, QUARANTINE_SCHEMA)


def store_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The quarantine table: every rejected record, kept beside silver."""
    store = fresh_store(spark, "quarantine", root)
    rows = batch.rejected_rows(spark, tables_dir)
    tables.replace_table(rows, store.path("quarantine"), store.fmt, None, ["ticker", "source_file", "line_no"])
    return tables.read_stored(spark, store.path("quarantine"), store.fmt, QUARANTINE_SCHEMA)


def answer_read_requests(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """What every logged history or market-status request gets from the stored gold table."""
    store = fresh_store(spark, "reads", root)
    gold = store_gold(spark, tables_dir, store.root)
    return requests.answer_read_requests(tables.read_landed(spark, tables_dir, "ticker_requests"), gold)


# -- downloads -------------------------------------------------------------------

def stored_tickers(spark: SparkSession, store: Store) -> DataFrame:
    """Every ticker that has a snapshot file in the store, one for each of its landing folders."""
    names = tables.folders_with(spark, store.landing, SNAPSHOT_FILES)
    return spark.createDataFrame([(name,) for name in names], "ticker string")


def refresh_universe(spark: SparkSession, tables_dir: str, store: Store, symbol: str | None = None) -> DataFrame:
    """The tickers a refresh downloads: landed, requested or downloaded by an earlier refresh, plus an optional new symbol."""
    requested = universe.requested_tickers(tables.read_landed(spark, tables_dir, "ticker_requests"))
    requested = requested.unionByName(stored_tickers(spark, store))
    if symbol is not None and normalize_symbol_text(symbol):
        extra = spark.range(1).select(F.lit(normalize_symbol_text(symbol)).alias("ticker"))
        requested = requested.unionByName(extra)
    return universe.ticker_universe(batch.bronze(spark, tables_dir), requested)


def land_downloads(
    spark: SparkSession, tables_dir: str, store: Store, now, symbol: str | None = None
) -> list[str]:
    """Fetch the universe's trailing two years and land them as CSV snapshots."""
    provider = tables.read_landed(spark, tables_dir, "provider_bars")
    fetched = fetch_daily_bars(provider, refresh_universe(spark, tables_dir, store, symbol), utc_date(now))
    return write_csv_snapshots(fetched, store.landing, snapshot_stamp(epoch_seconds(now)))


def landed_bars(spark: SparkSession, files: list[str]) -> DataFrame:
    """Records of landed snapshot files read back, typed."""
    if not files:
        empty = spark.createDataFrame([], FETCHED_SCHEMA)
        return empty.select(F.lit(None).cast("string").alias("source_file"), "trade_date", "close", "high", "low", "open", "volume")
    records = read_csv_snapshots(spark, files)
    return records.select(
        "source_file",
        parse_date_text("date").alias("trade_date"),
        parse_number_text("close").alias("close"),
        parse_number_text("high").alias("high"),
        parse_number_text("low").alias("low"),
        parse_number_text("open").alias("open"),
        parse_integer_text("volume").alias("volume"),
    )


def ingest_market_data(
    spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, root: str | None = None
) -> DataFrame:
    """The download job: land new snapshots and return their records read back, typed."""
    store = fresh_store(spark, "ingest", root)
    return landed_bars(spark, land_downloads(spark, tables_dir, store, now))


def stage_snapshot_files(
    spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, root: str | None = None
) -> DataFrame:
    """Download the universe, then stage every snapshot file in the store by field position, for files whose headers can't be trusted."""
    store = fresh_store(spark, "stage", root)
    land_downloads(spark, tables_dir, store, now)
    if not tables.path_matches(spark, snapshot_glob(store.landing)):
        return spark.createDataFrame([], "trade_date date, open double, high double, low double, close double, volume bigint, ticker string")
    positional = read_snapshots_by_position(spark, store.landing)
    return cleaning.staged_fields(positional, [f"_c{i}" for i in range(6)], cleaning.LANDED_FIELD_ORDER)


def all_records(spark: SparkSession, tables_dir: str, store: Store) -> DataFrame:
    """The landed-records table plus the records of every snapshot file in the store, of this and earlier downloads."""
    records = batch.landed_records(spark, tables_dir)
    if tables.path_matches(spark, snapshot_glob(store.landing)):
        records = records.unionByName(read_csv_snapshots(spark, snapshot_glob(store.landing)))
    return records


def refresh_market_layers(
    spark: SparkSession,
    tables_dir: str,
    symbol: str | None = "qbrx11",
    now=DEFAULT_NOW,
    root: str | None = None,
) -> DataFrame:
    """The ingest request end to end, in one session: download, land, bronze, silver, gold."""
    store = fresh_store(spark, "refresh", root)
    land_downloads(spark, tables_dir, store, now, symbol)
    write_bronze(all_records(spark, tables_dir, store), store)
    return build_models(spark, store)


# -- incremental maintenance ------------------------------------------------------

def _replace_ticker_folders(spark: SparkSession, store: Store, layer: str, staged: str) -> None:
    """Swap the staged ticker folders into a layer, one folder at a time.

    A folder leaves the staging area only when it takes its place, so a swap that was cut short can be finished by calling this again.
    """
    run = uuid.uuid4().hex[:12]
    target = store.path(layer)
    for folder in tables.list_folder(spark, staged):
        if not folder.startswith(PART + "="):
            continue
        dst = f"{target}/{folder}"
        if tables.path_exists(spark, dst):
            tables.rename_path(spark, dst, f"{store.root}/_replaced/{layer}-{run}/{folder}")
        tables.rename_path(spark, f"{staged}/{folder}", dst)


def finish_swaps(spark: SparkSession, store: Store, layer: str) -> None:
    """Finish swaps that a failure cut short: staged folders whose write had succeeded still take their places."""
    for name in tables.list_folder(spark, f"{store.root}/_staging"):
        staged = f"{store.root}/_staging/{name}"
        if name.startswith(f"{layer}-tickers-") and tables.path_exists(spark, f"{staged}/_SUCCESS"):
            _replace_ticker_folders(spark, store, layer, staged)


def rewrite_tickers(df: DataFrame, store: Store, layer: str, sort_by: list[str]) -> None:
    """Replace the rows of the tickers present in ``df``; other tickers' rows stay as they are.

    Rows of other tickers in the same folders are copied unchanged; folders without any of these tickers are not touched.
    """
    spark = df.sparkSession
    staged = f"{store.root}/_staging/{layer}-tickers-{uuid.uuid4().hex[:12]}"

    def stage(rows: DataFrame, complete: bool) -> None:
        out = rows.hint("rebalance", PART).sortWithinPartitions(PART, *sort_by).write.format(store.fmt).options(**tables.PLAIN_MEASURES).mode("append")
        # Staged folders may take their places only once both kinds of rows are there.
        out.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", complete).partitionBy(PART).save(staged)

    stage(with_folder(df), False)
    fresh = tables.read_stored(spark, staged, store.fmt, stored_schema(layer)).select(PART, "ticker").distinct()
    stored = store.read(spark, layer, [*df.columns, PART])
    beside = stored.join(fresh.select(PART).distinct(), PART, "left_semi").join(fresh, [PART, "ticker"], "left_anti")
    stage(beside.select(*df.columns, PART), True)
    _replace_ticker_folders(spark, store, layer, staged)


def of_tickers(rows: DataFrame, tickers: DataFrame) -> DataFrame:
    """Rows of a layer, read with ``PART``, that belong to some of ``tickers``; only the folders of those are read."""
    touched = with_folder(tickers.select("ticker")).distinct()
    return rows.join(touched, [PART, "ticker"], "left_semi").select(*rows.columns)


def merge_bars(current: DataFrame, incoming_valid: DataFrame) -> DataFrame:
    """Upsert: per key the higher-ranked of the stored bar and the incoming records.

    Only tickers with incoming records are returned, each with its full merged
    history.  Merging the same records again gives the same rows.
    """
    stored = of_tickers(current, incoming_valid).select(*LINEAGE_BAR_COLUMNS)
    incoming = incoming_valid.select(*LINEAGE_BAR_COLUMNS)
    return cleaning.latest_snapshot_wins(stored.unionByName(incoming)).select(*LINEAGE_BAR_COLUMNS)


def merge_silver(spark: SparkSession, store: Store, incoming_valid: DataFrame) -> DataFrame:
    """Merge valid records into stored silver by key; returns the touched tickers."""
    finish_swaps(spark, store, "silver")
    current = store.read(spark, "silver", [*LINEAGE_BAR_COLUMNS, PART])
    merged = merge_bars(current, incoming_valid)
    # The merged rows are written to staging before any silver folder moves, so
    # the plan never reads a folder it replaces.
    rewrite_tickers(merged, store, "silver", ["ticker", "trade_date"])
    return incoming_valid.select("ticker").distinct()


def _split_by_landing(spark: SparkSession, tables_dir: str, cutoff):
    records = batch.landed_records(spark, tables_dir)
    t = instant(cutoff)
    before = records.where(F.col("landed_at") < t)
    after = records.where(F.col("landed_at") >= t)
    return before, after


def merge_silver_bars(
    spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF, root: str | None = None
) -> DataFrame:
    """Silver built from records landed before ``cutoff``, then merged with the rest."""
    store = fresh_store(spark, "merge", root)
    before, after = _split_by_landing(spark, tables_dir, cutoff)
    initial = cleaning.latest_snapshot_wins(cleaning.typed_records(bronze_from_records(before)))
    write_layer(initial.select(*LINEAGE_BAR_COLUMNS), store, "silver", ["ticker", "trade_date"])
    merge_silver(spark, store, cleaning.valid_records(bronze_from_records(after)))
    return store.read(spark, "silver", LINEAGE_BAR_COLUMNS)


def incremental_gold_refresh(
    spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF, root: str | None = None
) -> DataFrame:
    """Gold kept current by recomputing only the tickers that received new records."""
    store = fresh_store(spark, "incremental", root)
    before, after = _split_by_landing(spark, tables_dir, cutoff)
    initial = cleaning.latest_snapshot_wins(cleaning.typed_records(bronze_from_records(before)))
    write_layer(initial.select(*LINEAGE_BAR_COLUMNS), store, "silver", ["ticker", "trade_date"])
    write_layer(
        indicators.gold_performance(store.read(spark, "silver", BAR_COLUMNS)),
        store,
        "gold",
        ["ticker", "trade_date"],
    )
    touched = merge_silver(spark, store, cleaning.valid_records(bronze_from_records(after)))
    bars = store.read(spark, "silver", BAR_COLUMNS).join(touched, "ticker", "left_semi")
    finish_swaps(spark, store, "gold")
    rewrite_tickers(indicators.gold_performance(bars), store, "gold", ["ticker", "trade_date"])
    return store.read(spark, "gold", GOLD_COLUMNS)


def extend_inputs(spark: SparkSession, store: Store, incoming_valid: DataFrame) -> None:
    """Merge valid records into silver and continue the stored decision inputs from each ticker's first changed session.

    What has changed is read off the two tables, not off the records, so a run that stopped between them is finished by the next
    one, and records that come again change nothing. Rows before the change are copied as they are.
    """
    touched = merge_silver(spark, store, incoming_valid)
    finish_swaps(spark, store, "inputs")
    columns = STORED_INPUT_SCHEMA.names
    held = of_tickers(store.read(spark, "inputs", [*columns, PART]), touched).select(F.struct(*columns).alias("held"))
    bars = of_tickers(store.read(spark, "silver", [*BAR_COLUMNS, PART]), touched).select(*BAR_COLUMNS)
    same_bar = (F.col("ticker") == F.col("held.ticker")) & (F.col("trade_date") == F.col("held.trade_date"))
    values = lambda prefix: F.struct(*[F.col(prefix + m).alias(m) for m in MEASURES])
    changed = F.col("held").isNull() | ~values("").eqNullSafe(values("held."))
    own = Window.partitionBy("ticker")
    numbered = bars.join(held, same_bar, "left").select("*", changed.alias("changed"), F.row_number().over(own.orderBy("trade_date")).alias("nth"))
    first = F.min(F.when(F.col("changed"), F.col("nth"))).over(own)
    stale = numbered.withColumn("first", first).where(F.col("first").isNotNull())
    kept = stale.where(F.col("nth") < F.col("first"))
    known = F.col("nth") < F.col("first")
    state = [F.when(known, F.col(f"held.{c}")).alias(c) for c in ("ema_21", "avg_gain", "avg_loss")]
    recent = stale.where(F.col("nth") >= F.col("first") - indicators.LOOK_BACK).select(*BAR_COLUMNS, known.alias("known"), *state)
    rows = kept.select("held.*").unionByName(indicators.continued_inputs(recent))
    rewrite_tickers(rows, store, "inputs", ["ticker", "trade_date"])


def extend_decision_inputs(
    spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF, root: str | None = None
) -> DataFrame:
    """Decision inputs of the records landed before ``cutoff``, then brought up to date with the others."""
    store = fresh_store(spark, "extend", root)
    before, after = _split_by_landing(spark, tables_dir, cutoff)
    initial = cleaning.latest_snapshot_wins(cleaning.typed_records(bronze_from_records(before)))
    write_layer(initial.select(*LINEAGE_BAR_COLUMNS), store, "silver", ["ticker", "trade_date"])
    write_layer(indicators.stored_inputs(store.read(spark, "silver", BAR_COLUMNS)), store, "inputs", ["ticker", "trade_date"])
    extend_inputs(spark, store, cleaning.valid_records(bronze_from_records(after)))
    return read_inputs(spark, store)
