"""Compaction, downloads of changes, decisions without hindsight and correlations on small cases."""

import datetime as dt

import numpy as np
import pytest

from barlake.operators.cleaning import needed_records
from barlake.plans import batch, replay
from barlake.plans.clock import instant
from barlake.schemas import RECORD_SCHEMA
from barlake.sources.landing import bronze_from_records
from tests.conftest import data_dir, normalize_rows, spark_rows_utc
from tests.test_replay import _key, _signal_on


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def rows(spark, df):
    return normalize_rows(spark_rows_utc(spark, df))


def test_records_that_time_travel_needs_stay(spark):
    # Made-up downloads of one session, with a record that no download minute dates.
    stamps = ["20240101_1000", "20240901_1000", "20241001_0000", "20241101_1000", "20241201_1000", "undated"]
    lines = [(f"stock_prices/A/A_{s}.csv", 1, dt.datetime(2024, 1, 1), "2023-12-29", "1", None, None, None, None) for s in stamps]
    lines += [(f"stock_prices/A/A_{stamps[0]}.csv", n, dt.datetime(2024, 1, 1), d, c, None, None, None, None) for n, d, c in [(2, None, "A.SA"), (3, "2023-12-29", "")]]
    bronze = bronze_from_records(spark.createDataFrame(lines * 2, RECORD_SCHEMA))
    left = [(r.source_file[17:-4], r.line_no) for r in needed_records(bronze, instant("2024-10-01")).collect()]
    assert sorted(left) == [(stamps[0], 2), (stamps[0], 3), *[(s, 1) for s in stamps[2:5]]]
    assert needed_records(bronze.where("false"), instant("2024-10-01")).count() == 0
    undated = bronze.where("snapshot_at is null")
    assert needed_records(undated, instant("2024-10-01")).count() == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_decisions_without_hindsight_equal_a_replay(spark, scale):
    small = data_dir(scale)
    valid = batch.valid(spark, small).where("snapshot_at is not null").collect()
    rank = lambda r: _key((r.snapshot_at, r.source_file, r.close, r.open, r.high, r.low, r.volume))
    by_ticker = {}
    for r in valid:
        by_ticker.setdefault(r.ticker, {}).setdefault(r.snapshot_at, []).append(r)
    want = {}
    for ticker, downloads in by_ticker.items():
        known = {}
        for at in sorted(downloads):
            for r in downloads[at]:
                if r.trade_date not in known or rank(r) > rank(known[r.trade_date]):
                    known[r.trade_date] = r
            bars = [(d, known[d].close, known[d].volume) for d in sorted(known)]
            want[ticker, at] = (bars[-1][0], bars[-1][1], _signal_on(bars, bars[-1][0]))
    labels = {(r.ticker, r.trade_date): r.signal for r in batch.signal_history(spark, small).collect()}
    got = replay.decide_after_each_download(spark, small).collect()
    assert {(r.ticker, r.snapshot_at): (r.trade_date, r.execution_price, r.signal) for r in got} == want and len(got) == len(want)
    assert all(r.current_signal == labels[r.ticker, r.trade_date] and r.changed == (r.signal != r.current_signal) for r in got)
