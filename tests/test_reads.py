"""Market reads, the distinct-key sketch and the parallel fetch."""

import datetime as dt

from pyspark.sql import functions as F

from barlake.operators import market
from barlake.plans import batch
from tests.conftest import data_dir


def test_distinct_key_estimate_within_two_percent(spark):
    folder = data_dir("sf0.01")
    est = batch.approx_distinct_bar_keys(spark, folder).first()
    exact = batch.latest_snapshot_wins(spark, folder).count()
    assert est.valid_records == batch.valid(spark, folder).count()
    assert abs(est.distinct_keys_est - exact) <= 0.02 * exact


def test_conform_series_takes_first_present_alias(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2024, 1, 2), None, 0.0, 1.0)],
        "ticker string, data_referencia date, close double, preco_fechamento double, bband_superior double",
    )
    row = market.conform_series(df).first()
    # close is null, so the alias value 0.0 is used (a zero is a value, not a gap).
    assert row.trade_date == dt.date(2024, 1, 2)
    assert row.close == 0.0 and row.band_upper == 1.0 and row.band_lower is None


def test_one_row_per_ticker_needs_an_order(spark):
    df = spark.createDataFrame(
        [("A", 1, 10.0), ("A", 3, 11.0), ("A", 2, 12.0), ("B", 5, 1.0)], "ticker string, seq int, close double"
    )
    got = {r.ticker: (r.seq, r.close) for r in market.one_row_per_ticker(df, ["seq"]).collect()}
    assert got == {"A": (3, 11.0), "B": (5, 1.0)}


def test_latest_bar_keeps_stale_tickers_and_status_drops_them(spark):
    folder = data_dir("sf0.001")
    latest = {r.ticker for r in batch.latest_bar(spark, folder).collect()}
    status = {r.ticker for r in batch.market_status(spark, folder).collect()}
    stale = {r.ticker for r in batch.stale_tickers(spark, folder).collect()}
    assert status <= latest and stale == latest - status and stale
    assert batch.preview_table(spark, folder).count() == 5
    assert batch.ticker_history(spark, folder, "unknown").count() == 0
    empty = batch.gold_performance(spark, folder).where(F.lit(False))
    assert market.market_status(empty).count() == 0
