"""What happens around a first clean run: second runs, crashes, late files, empty layers, new registrations."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from barlake.plans import batch, decisions, layers, replay
from barlake.schemas import BRONZE_SCHEMA, LINEAGE_BAR_COLUMNS, RECORD_SCHEMA
from barlake.sources import tables
from barlake.streaming import feed, ingest, signals, status, upsert
from tests.conftest import data_dir, normalize_rows, spark_rows_utc


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def record(name, line, day, landed):
    return (f"stock_prices/ABCD3/{name}.csv", line, landed, day, "1.5", "2", "1", "1.2", "10")


def test_redelivery_adds_nothing_and_late_files_are_loaded(spark, tmp_path):
    landing, bronze = str(tmp_path / "landing"), str(tmp_path / "bronze")
    run = lambda: feed.run_available(ingest.start_ingest(spark, landing, bronze, str(tmp_path / "checkpoint")))
    stored = lambda: sorted((r.source_file.split("/")[-1], r.line_no) for r in spark.read.schema(BRONZE_SCHEMA).parquet(bronze).collect())
    write = lambda rows, folder: spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{landing}/{folder}")
    new, old = "ABCD3_20240601_1000", "ABCD3_20240101_1000"
    write([record(new, 1, "2024-05-31", dt.datetime(2024, 6, 1))], "first")
    run()
    write([record(new, 1, "2024-05-31", dt.datetime(2024, 6, 9))], "again")
    write([record(old, 1, "2023-12-29", dt.datetime(2024, 1, 1)), record(old, 2, "2023-12-28", dt.datetime(2024, 1, 1))], "any/other-name")
    run()
    assert stored() == [(f"{old}.csv", 1), (f"{old}.csv", 2), (f"{new}.csv", 1)]


def test_files_of_any_age_are_loaded_once(spark, tmp_path):
    landing, day = tmp_path / "landing", 86_400
    write = lambda folder, rows: spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{landing}/{folder}")
    age = lambda folder, days: [os.utime(f, (time.time() - days * day,) * 2) for f in (landing / folder).iterdir()]
    store = layers.Store(str(tmp_path / "store"))

    def run():
        feed.run_available(ingest.start_ingest(spark, str(landing), store.path("bronze"), str(tmp_path / "c1")))
        feed.run_available(upsert.start_upsert(spark, str(landing), store, str(tmp_path / "c2")))
        feed.run_available(status.start_status(spark, str(landing), str(tmp_path / "view"), str(tmp_path / "c3")))
        feed.run_available(signals.start_signals(spark, str(landing), str(tmp_path / "decisions"), str(tmp_path / "c4")))

    write("new", [record("ABCD3_20240601_1000", 1, "2024-05-31", dt.datetime(2024, 6, 1))])
    run()
    write("old", [("stock_prices/WXYZ4/WXYZ4_20240601_1000.csv", 1, dt.datetime(2024, 6, 1), "2024-05-31", "1.5", "2", "1", "1.2", "10")])
    age("old", 365)
    for _ in range(2):
        run()
        for layer in ("bronze", "silver"):
            assert sorted(r.ticker for r in store.read(spark, layer, ["ticker"]).collect()) == ["ABCD3", "WXYZ4"]
        for path in ("view", "decisions"):
            assert sorted(r.ticker for r in spark.read.parquet(str(tmp_path / path)).collect()) == ["ABCD3", "WXYZ4"]


def test_landed_snapshots_reach_bronze_by_stream(spark, small, tmp_path):
    root = str(tmp_path / "store")
    read = layers.ingest_market_data(spark, small, root=root)
    for _ in range(2):
        feed.run_available(ingest.start_snapshot_ingest(spark, f"{root}/landing", f"{root}/bronze", f"{root}/_checkpoint"))
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(f"{root}/bronze")
    assert bronze.count() == read.count() > 0
    files = bronze.groupBy("source_file").agg(F.max("line_no").alias("last"), F.count("*").alias("n"))
    assert files.where("last <> n").count() == 0


def test_snapshot_stream_adds_the_download_to_bronze(spark, small):
    bronze = ingest.stream_snapshot_files(spark, small).persist()
    new = bronze.where(F.col("snapshot_at") == F.expr("timestamp'2025-01-02 18:30:00 UTC'"))
    want = layers.ingest_market_data(spark, small).withColumn("volume", F.col("volume").cast("double"))
    columns = ["date", "close", "high", "low", "open", "volume"]
    got = new.withColumn("date", F.to_date("date")).select(*columns)
    assert normalize_rows(got.collect()) == normalize_rows(want.withColumnRenamed("trade_date", "date").select(*columns).collect())
    landed = batch.landed_records(spark, small).select("source_file", "line_no").distinct().count()
    assert bronze.count() == landed + new.count() and new.count() > 0


def test_merge_after_a_crash_between_renames_loses_nothing(spark, small, tmp_path, monkeypatch):
    whole = normalize_rows(spark_rows_utc(spark, layers.merge_silver_bars(spark, small, root=str(tmp_path / "whole"))))
    store = layers.Store(str(tmp_path / "crashed"))
    rename, swapped = tables.rename_path, []

    def failing(session, src, dst):
        if "-tickers-" in src:
            swapped.append(src)
            if len(swapped) == 2:
                raise OSError("made-up crash between the renames")
        rename(session, src, dst)

    monkeypatch.setattr(tables, "rename_path", failing)
    with pytest.raises(OSError, match="made-up"):
        layers.merge_silver_bars(spark, small, root=store.root)
    monkeypatch.undo()
    _, after = layers._split_by_landing(spark, small, layers.DEFAULT_CUTOFF)
    layers.merge_silver(spark, store, layers.cleaning.valid_records(layers.bronze_from_records(after)))
    assert normalize_rows(spark_rows_utc(spark, store.read(spark, "silver", LINEAGE_BAR_COLUMNS))) == whole


def test_bronze_keeps_the_snapshots_of_every_refresh(spark, small, tmp_path):
    store = layers.Store(str(tmp_path / "store"))
    for now in ("2025-01-02 18:30:00", "2025-01-03 18:30:00"):
        layers.refresh_market_layers(spark, small, now=now, root=store.root)
    stamps = {r.d for r in layers.read_bronze(spark, store).select(F.regexp_extract("source_file", r"_(\d{8})_\d{4}\.csv$", 1).alias("d")).distinct().collect()}
    assert {"20250102", "20250103"} <= stamps


def test_layers_without_rows_can_be_read_and_merged(spark, small, tmp_path):
    early = "2000-01-01 00:00:00"
    assert layers.merge_silver_bars(spark, small, early, str(tmp_path / "a")).count() == batch.latest_snapshot_wins(spark, small).count()
    assert layers.incremental_gold_refresh(spark, small, early, str(tmp_path / "b")).count() == batch.gold_performance(spark, small).count()
    store, landing = layers.Store(str(tmp_path / "c")), str(tmp_path / "landing")
    run = lambda: feed.run_available(upsert.start_upsert(spark, landing, store, str(tmp_path / "checkpoint")))
    landed = dt.datetime(2024, 6, 1)
    for folder, day in (("1", "not a date"), ("2", "2024-05-31")):
        spark.createDataFrame([record("ABCD3_20240601_1000", int(folder), day, landed)], RECORD_SCHEMA).write.parquet(f"{landing}/{folder}")
        run()
    assert store.read(spark, "silver", LINEAGE_BAR_COLUMNS).count() == 1


def test_audit_takes_the_old_log_once(spark, small, tmp_path):
    log = tables.read_landed(spark, small, "decision_log").count()
    made = decisions.record_latest_decisions(spark, small, root=str(tmp_path / "store")).count()
    assert decisions.append_decision_audit(spark, small, root=str(tmp_path / "store")).count() == log + 2 * made


def test_registered_name_follows_the_newest_bronze(spark, small):
    layers.register_bronze_table(spark, data_dir("odd"), "moving_bronze")
    assert layers.register_bronze_table(spark, small, "moving_bronze").count() == batch.landed_records(spark, small).count()
    assert spark.table("moving_bronze").count() == batch.landed_records(spark, small).count()


def test_late_records_and_decisions_are_all_valid_records(spark, small):
    late = signals.stream_late_records(spark, small)
    accepted = signals.stream_signals(spark, small).groupBy("ticker").count()
    both = accepted.join(late, "ticker", "full").select("ticker", F.expr("coalesce(count, 0) + coalesce(late_records, 0) AS n"))
    valid = batch.valid(spark, small).groupBy("ticker").agg(F.count("*").alias("n"))
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, valid.collect()))


def test_first_arrivals_stand_for_all_records_of_a_task(spark):
    batches = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = [record(f"ABCD3_202406{day:02}_1000", line, f"2024-05-{line + 10}", dt.datetime(2024, 6, day)) for day in (3, 2, 9) for line in range(1, 15)]
        rows.append(("stock_prices/ABCD3/x.csv", 1, dt.datetime(2024, 6, 1), "2024-05-11", "7", "2", "1", "1.2", None))
        first = signals.first_arrivals(signals.valid_arrivals(spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1))).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batches)
    assert len(first) == 14 and sum(r.records for r in first) == 43
    early = next(r for r in first if str(r.trade_date) == "2024-05-11")
    assert (early.close, early.volume, early.records) == (7.0, None, 4)
    assert {r.source_file[-17:] for r in first if r.records == 3} == {"20240602_1000.csv"}


def test_first_arrivals_go_on_before_a_task_has_read_all_its_records(spark):
    batches = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = [record(f"ABCD3_202406{day:02}_1000", line, f"2024-05-{line + 10}", dt.datetime(2024, 6, day)) for day in (3, 2) for line in range(1, 15)]
        valid = signals.valid_arrivals(spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1))
        parted, whole = signals.first_arrivals(valid, gathered=10).collect(), signals.first_arrivals(valid, gathered=14).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batches)
    for first in (parted, whole):
        # No more than a portion was held, so both downloads of a session come out, and no record is lost.
        assert len(first) == 28 and sum(r.records for r in first) == 28


def test_stored_quarantine_holds_the_rejected_records(spark, small):
    assert normalize_rows(layers.silver_quarantine_table(spark, small).collect()) == normalize_rows(batch.rejected_rows(spark, small).collect())


def test_replay_needs_as_many_versions_as_it_numbers(spark, small):
    needed = {r.ticker: r.versions for r in replay.audit_replay_versions(spark, small).collect()}
    decided = batch.audit_latest_decisions(spark, small).where("decided_at is not null").select("ticker", "decided_at").collect()
    known = {}
    for r in batch.valid(spark, small).where("snapshot_at is not null").select("ticker", "snapshot_at").distinct().collect():
        known.setdefault(r.ticker, []).append(r.snapshot_at)
    expected = {r.ticker: set() for r in decided}
    for r in decided:
        expected[r.ticker] |= set(sorted(t for t in known.get(r.ticker, []) if t <= r.decided_at)[-1:])
    assert needed == {ticker: len(versions) for ticker, versions in expected.items()}
