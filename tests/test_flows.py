"""Writing flows and streams give the same rows as their batch definitions."""


import pytest
from pyspark.sql import functions as F

from barlake.plans import batch, decisions, layers
from barlake.streaming import ingest, signals, status, upsert
from barlake.streaming.feed import run_available
from tests.conftest import data_dir, normalize_rows, spark_rows_utc


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def same(spark, a, b):
    got, want = normalize_rows(spark_rows_utc(spark, a)), normalize_rows(spark_rows_utc(spark, b))
    assert len(got) == len(want)
    assert got == want


def test_load_bronze_round_trip(spark, small):
    same(spark, layers.load_bronze(spark, small), batch.bronze(spark, small))


def test_register_bronze_table_reads_every_partition(spark, small):
    same(spark, layers.register_bronze_table(spark, small, name="bronze_check"), batch.bronze(spark, small))


def test_merge_and_incremental_equal_full_rebuild(spark, small):
    same(spark, layers.merge_silver_bars(spark, small), batch.latest_snapshot_wins(spark, small))
    same(spark, layers.incremental_gold_refresh(spark, small), batch.gold_performance(spark, small))


def test_refresh_twice_gives_same_gold(spark, small, tmp_path):
    root = str(tmp_path / "store")
    first = spark_rows_utc(spark, layers.refresh_market_layers(spark, small, root=root))
    second = spark_rows_utc(spark, layers.refresh_market_layers(spark, small, root=root))
    assert normalize_rows(first) == normalize_rows(second)


def test_ingest_reads_back_what_was_fetched(spark, small):
    landed = layers.ingest_market_data(spark, small)
    fetched = batch.fetch_daily_bars(spark, small, as_of="2025-01-02")
    nan_to_null = lambda c: F.nanvl(F.col(c), F.lit(None).cast("double"))
    want = fetched.select(
        "trade_date", nan_to_null("close"), nan_to_null("high"), nan_to_null("low"), nan_to_null("open"), "volume"
    )
    same(spark, landed.drop("source_file"), want)


def test_audit_append_keeps_earlier_rows(spark, small):
    audit = decisions.append_decision_audit(spark, small)
    earlier = spark.read.parquet(f"{small}/decision_log.parquet")
    new = decisions.latest_decisions(spark, small)
    assert audit.count() == earlier.count() + new.count()
    assert earlier.exceptAll(audit).count() == 0


def test_streams_equal_batch(spark, small):
    same(spark, ingest.stream_ingest(spark, small), batch.bronze(spark, small).dropDuplicates(["source_file", "line_no"]))
    same(spark, upsert.stream_silver_upsert(spark, small), batch.latest_snapshot_wins(spark, small))
    status_batch = batch.market_status(spark, small).drop("return_pct", "sma_7")
    same(spark, status.stream_market_status(spark, small), status_batch)


def test_stream_signals_match_batch_rule_on_accepted_series(spark, small):
    streamed = signals.stream_signals(spark, small)
    # Brute force: replay arrival order in plain Python over the collected records.
    recs = batch.landed_records(spark, small)
    typed = signals.valid_arrivals(recs).orderBy("landed_at", "source_file", "line_no").collect()
    last = {}
    accepted = []
    for r in typed:
        if r.ticker in last and r.trade_date <= last[r.ticker]:
            continue
        last[r.ticker] = r.trade_date
        accepted.append((r.ticker, r.trade_date, r.close, r.source_file))
    got = sorted((r.ticker, r.trade_date, r.close, r.source_file) for r in streamed.collect())
    assert got == sorted(accepted)


def test_market_status_json_parses_back(spark, small):
    import json

    records = [json.loads(r.record) for r in batch.market_status_json(spark, small).collect()]
    rows = batch.market_status(spark, small).collect()
    assert len(records) == len(rows)
    names = ["ticker", "trade_date", "open", "high", "low", "close", "volume", "return_pct", "sma_7"]
    by_ticker = {r.ticker: r for r in rows}
    for rec in records:
        assert list(rec) == names
        row = by_ticker[rec["ticker"]]
        assert rec["trade_date"] == row.trade_date.isoformat()
        assert rec["close"] == row.close and rec["sma_7"] == row.sma_7


def test_repeated_merge_changes_nothing(spark, small, tmp_path):
    from barlake.operators import cleaning

    store = layers.Store(str(tmp_path / "merge"))
    merged = layers.merge_silver_bars(spark, small, root=store.root)
    before = normalize_rows(spark_rows_utc(spark, merged))
    again = cleaning.valid_records(batch.bronze(spark, small))
    layers.merge_silver(spark, store, again)
    after = normalize_rows(spark_rows_utc(spark, store.read(spark, "silver", merged.columns)))
    assert before == after


def test_failed_load_leaves_the_old_bronze_readable(spark, small, tmp_path):
    store = layers.Store(str(tmp_path / "store"))
    records = batch.landed_records(spark, small)
    layers.write_bronze(records, store)
    before = layers.read_bronze(spark, store).count()
    broken = records.withColumn("date", F.raise_error(F.lit("made-up read failure")))
    with pytest.raises(Exception):
        layers.write_bronze(broken, store)
    assert layers.read_bronze(spark, store).count() == before


def test_stream_restart_without_new_files_adds_nothing(spark, small, tmp_path):
    from barlake.sources import tables
    from barlake.streaming import feed

    root = str(tmp_path / "stream")
    count = ingest.stream_ingest(spark, small, root=root).count()
    feed.run_available(
        ingest.start_ingest(spark, f"{root}/landing", f"{root}/bronze", f"{root}/_checkpoints/ingest")
    )
    assert tables.read_stored(spark, f"{root}/bronze").count() == count


def test_market_reads_from_the_store_equal_those_from_landed_records(spark, small, tmp_path):
    store = layers.Store(str(tmp_path))
    layers.store_gold(spark, small, store.root)
    layers.store_inputs(spark, small, store.root)
    same(spark, layers.stored_market_status(spark, store), batch.market_status(spark, small))
    same(spark, layers.stored_market_board(spark, store), batch.market_board(spark, small))
    history = layers.stored_ticker_history(spark, store, " qbrx11.sa")
    same(spark, history, batch.ticker_history(spark, small, " qbrx11.sa"))
    assert "PartitionFilters: [isnotnull(part_ticker" in history._jdf.queryExecution().toString()


def test_streamed_decisions_reach_the_audit_once(spark, small, tmp_path):
    audit = f"{tmp_path}/audit"
    log = batch.read_landed(spark, small, "decision_log")
    after = signals.stream_decision_audit(spark, small, 2, str(tmp_path)).persist()
    before, decided = log.count(), after.count() - log.count()
    assert decided > 0 and log.exceptAll(after).count() == 0
    # A new checkpoint delivers every decision again, as after a failure.
    run_available(signals.start_audit(spark, f"{tmp_path}/decisions", audit, f"{tmp_path}/_checkpoints/again"))
    assert decisions.read_audit(spark, audit).count() == before + decided


def test_load_bronze_keeps_its_counts(spark, small, tmp_path):
    layers.load_bronze(spark, small, str(tmp_path))
    same(spark, spark.read.parquet(f"{tmp_path}/bronze_counts"), batch.count_by_ticker(spark, small))
