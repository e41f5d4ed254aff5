"""Bar versions, repaired records, missing sessions, trades and answered reads on small cases."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from barlake.operators.backtest import trade_summary
from barlake.operators.cleaning import typed_records
from barlake.operators.versions import bar_versions, bars_at
from barlake.plans import batch, history, layers, repair
from barlake.plans.clock import instant
from barlake.schemas import BAR_COLUMNS, LINEAGE_BAR_COLUMNS, QUARANTINE_SCHEMA, RECORD_SCHEMA, VERSION_COLUMNS
from barlake.sources import tables
from barlake.sources.landing import bronze_from_records
from tests.conftest import data_dir, normalize_rows, spark_rows_utc


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def rows(spark, df):
    return normalize_rows(spark_rows_utc(spark, df))


def landed(spark, files):
    """Landed records of {download minute: {date: close}} for one made-up ticker."""
    lines = [
        (f"stock_prices/ABCD3/ABCD3_{stamp}.csv", i, dt.datetime(2024, 6, 1), day, close, "2", "1", "1.2", "10")
        for stamp, bars in files.items()
        for i, (day, close) in enumerate(bars.items(), 1)
    ]
    return spark.createDataFrame(lines, RECORD_SCHEMA)


def test_versions_hold_every_past_state(spark, small, tmp_path):
    store = layers.Store(str(tmp_path))
    versions = history.bar_version_history(spark, small, store.root).persist()
    assert versions.count() < batch.valid(spark, small).count()
    for as_of in ("2024-02-01 00:00:00", "2024-07-01 12:00:00", "2024-12-31 23:59:00"):
        want = batch.bars_as_of(spark, small, as_of).select(*BAR_COLUMNS)
        assert rows(spark, bars_at(versions, instant(as_of))) == rows(spark, want)
        assert rows(spark, history.stored_bars_as_of(spark, store, as_of)) == rows(spark, want)


def test_versions_leave_out_odd_records_and_repeats(spark):
    # Made up: dates that are missing or day first, a missing close and a path without a download minute.
    files = {"20240601_1000": {"2024-05-31": "1.5", None: "1.6", "31/05/2024": "1.7"}, "20240602_1000": {"2024-05-31": None, "2024-05-30": "1.8"}}
    odd = spark.createDataFrame([("elsewhere.csv", 1, dt.datetime(2024, 6, 1), "2024-05-31", *["3"] * 5)], RECORD_SCHEMA)
    records = landed(spark, files).unionByName(odd)
    for delivered in (records, records.unionByName(records)):
        found = bar_versions(typed_records(bronze_from_records(delivered))).collect()
        assert sorted((r.ticker, str(r.trade_date), r.close, r.known_to) for r in found) == [("ABCD3", "2024-05-30", 1.8, None), ("ABCD3", "2024-05-31", 1.5, None)]
    assert bar_versions(typed_records(bronze_from_records(records.limit(0)))).count() == 0


def test_a_late_download_splits_a_version(spark, tmp_path):
    store = layers.Store(str(tmp_path))
    first = {"20240601_1000": {"2024-05-31": "1.5"}, "20240603_1000": {"2024-05-31": "1.50"}}
    late = {"20240602_1000": {"2024-05-31": "1.7"}}
    layers.write_bronze(landed(spark, first), store)
    history.write_versions(layers.read_bronze(spark, store), store)
    assert store.read(spark, "versions", VERSION_COLUMNS).count() == 1
    layers.write_bronze(landed(spark, first | late), store)
    history.refresh_versions(spark, store, spark.createDataFrame([("ABCD3",)], "ticker string"))
    stored = store.read(spark, "versions", VERSION_COLUMNS).orderBy("known_from").collect()
    assert [r.close for r in stored] == [1.5, 1.7, 1.5]
    assert [r.known_to for r in stored] == [r.known_from for r in stored[1:]] + [None]


def test_repair_survives_a_crash_between_its_tables(spark, tmp_path, monkeypatch):
    # Made-up downloads: one with day-first dates, one with dates that mean nothing.
    files = {
        "20240601_1000": {"2024-05-30": "1.1", "2024-05-31": "1.2"},
        "20240602_1000": {"31/05/2024": "1.3", "03/06/2024": "1.4", "31/02/2024": "9", "04/06/2024": "n/a", " 05/06/2024": "9"},
    }
    store = layers.Store(str(tmp_path))
    layers.write_bronze(landed(spark, files), store)
    layers.build_silver(spark, store)
    quarantined = lambda: sorted(r.line_no for r in tables.read_stored(spark, store.path("quarantine"), schema=QUARANTINE_SCHEMA).collect())
    silver = lambda: {str(r.trade_date): r.close for r in store.read(spark, "silver", BAR_COLUMNS).collect()}
    assert quarantined() == [1, 2, 3, 4, 5]

    rename = tables.rename_path

    def failing(session, src, dst):
        if "_staging/quarantine" in src:
            raise OSError("made-up crash between the two renames")
        rename(session, src, dst)

    monkeypatch.setattr(tables, "rename_path", failing)
    with pytest.raises(OSError, match="made-up"):
        repair.repair_quarantine(spark, store)
    monkeypatch.undo()
    for _ in range(2):
        repair.repair_quarantine(spark, store)
        assert quarantined() == [3, 4, 5]
        assert silver() == {"2024-05-30": 1.1, "2024-05-31": 1.3, "2024-06-03": 1.4}


def test_trades_equal_a_replay_of_the_labels(spark, small):
    labels = batch.signal_history(spark, small).orderBy("ticker", "trade_date").collect()
    want = []
    for ticker, bars in itertools.groupby(labels, key=lambda r: r.ticker):
        entry = None
        for bar in bars:
            if entry is None and bar.signal == "BUY":
                entry = bar
            elif entry is not None and bar.signal == "SELL":
                want.append((ticker, entry.trade_date, entry.close, bar.trade_date, bar.close))
                entry = None
        if entry is not None:
            want.append((ticker, entry.trade_date, entry.close, None, None))
    trades = batch.rule_backtest(spark, small)
    assert [tuple(r)[:5] for r in trades.orderBy("ticker", "entry_date").collect()] == want


def test_trade_summary(spark):
    trades = spark.createDataFrame(
        [("A", 1, 10.0), ("A", 2, -50.0), ("A", None, None), ("B", 1, -100.0), ("C", None, None)], "ticker string, exit_date int, return_pct double"
    )
    got = {r.ticker: tuple(r)[1:] for r in trade_summary(trades).collect()}
    assert got["A"] == (2, 1, 50.0, pytest.approx(-45.0))
    assert got["B"] == (1, 0, 0.0, -100.0) and got["C"] == (0, 1, None, None)


def test_reads_are_answered_from_gold_alone(spark, small, tmp_path):
    answers = layers.answer_read_requests(spark, small, str(tmp_path))
    assert "price_lines" not in answers._jdf.queryExecution().toString()
    history_rows = batch.gold_performance(spark, small).groupBy("ticker").count()
    found = answers.where("route = 'GET /history' and rows > 0").select("ticker", F.col("rows").alias("count")).distinct()
    assert found.exceptAll(history_rows).count() == 0 and found.count() > 0


def test_inputs_in_portions_equal_a_rebuild(spark, small, tmp_path):
    store = layers.Store(str(tmp_path))
    records = batch.landed_records(spark, small)
    cuts = [instant(t) for t in ("2024-03-01", "2024-06-01", "2024-09-15")]
    layers.write_layer(layers.cleaning.latest_snapshot_wins(batch.typed(spark, small).where("false")).select(*LINEAGE_BAR_COLUMNS), store, "silver", ["ticker"])
    layers.write_layer(layers.indicators.stored_inputs(store.read(spark, "silver", BAR_COLUMNS)), store, "inputs", ["ticker"])
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = records.where(F.lit(True) if low is None else F.col("landed_at") >= low).where(F.lit(True) if high is None else F.col("landed_at") < high)
        layers.extend_inputs(spark, store, layers.cleaning.valid_records(layers.bronze_from_records(part)))
    want = rows(spark, batch.decision_inputs(spark, small))
    assert rows(spark, layers.read_inputs(spark, store)) == want
    files = lambda: {f: f.stat().st_mtime_ns for f in (tmp_path / "inputs").rglob("*.parquet")}
    before = files()
    layers.extend_inputs(spark, store, batch.valid(spark, small))
    assert files() == before
