"""Parsing, validity and deduplication of landed records."""

import datetime as dt

from pyspark.sql import functions as F

from barlake.functions.parsing import parse_date_text, parse_integer_text, parse_number_text
from barlake.functions.paths import snapshot_from_path, ticker_from_path
from barlake.operators import cleaning
from barlake.schemas import RECORD_SCHEMA
from barlake.sources.landing import bronze_from_records

T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
F1 = "stock_prices/AAAA3/AAAA3_20240301_1200.csv"
F2 = "stock_prices/AAAA3/AAAA3_20240402_0930.csv"


def _records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def _rows():
    # Made-up landed records: a second header line, a day-first date, a
    # cut-off record, equal numbers written differently and a revision.
    return [
        (F1, 1, T0, None, "AAAA3.SA", "AAAA3.SA", "AAAA3.SA", "AAAA3.SA", "AAAA3.SA"),
        (F1, 2, T0, "2024-01-02", "10.0", "10.5", "9.5", "9.8", "100"),
        (F1, 3, T0, "2024-01-03 00:00:00-03:00", "11.0", "11.2", "10.0", None, "200"),
        (F1, 4, T0, "04/01/2024", "12.0", "12.0", "12.0", "12.0", "1"),
        (F1, 5, T0, "2024-01-05", "n/a", None, None, None, None),
        (F2, 1, T0, None, "AAAA3.SA", "AAAA3.SA", "AAAA3.SA", "AAAA3.SA", "AAAA3.SA"),
        (F2, 2, T0, "2024-01-02", "10.00", "10.5", "9.5", "9.8", "100"),
        (F2, 3, T0, "2024-01-03", "11.000001", "11.2", "10.0", None, "200"),
        (F2, 3, T0, "2024-01-03", "11.000001", "11.2", "10.0", None, "200"),
    ]


def test_parsers(spark):
    df = spark.createDataFrame(
        [("2024-02-30", "1e3", "12"), ("2024-01-02T10:00", " 5", "1.5"), ("2024-01-02", "-0.5", "-7"), ("x2024-01-02", "NaN", ""), ("2024-01-02 x", "5.", "+3")],
        "d string, n string, i string",
    )
    got = df.select(
        parse_date_text("d").alias("d"), parse_number_text("n").alias("n"), parse_integer_text("i").alias("i")
    ).collect()
    assert [tuple(r) for r in got] == [
        (None, 1000.0, 12),
        (dt.date(2024, 1, 2), None, None),
        (dt.date(2024, 1, 2), -0.5, -7),
        (None, None, None),
        (dt.date(2024, 1, 2), None, 3),
    ]


def test_path_lineage(spark):
    df = spark.createDataFrame(
        [("stock_prices/^QBIX/^QBIX_20240116_1001.csv",), ("elsewhere/x.csv",), ("stock_prices/AB/AB_20240230_1001.csv",)],
        "p string",
    )
    got = df.select(ticker_from_path("p").alias("t"), F.unix_seconds(snapshot_from_path("p")).alias("s")).collect()
    assert [tuple(r) for r in got] == [("^QBIX", 1705399260), ("", None), ("AB", None)]


def test_download_minutes_at_the_edges(spark):
    stamps = ["20240116_2400", "20240116_2360", "20241301_1001", "20240229_2359", "20230229_0000"]
    paths = [f"stock_prices/AB/AB_{s}.csv" for s in stamps] + ["_20240116_1001.csv\n", "_20240116_1001.csv.csv", "20240116_1001.csv", None]
    got = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "i int, p string").select("i", F.unix_seconds(snapshot_from_path("p")).alias("s"))
    assert {r.i: r.s for r in got.collect() if r.s is not None} == {3: 1709251140, 5: 1705399260}


def test_silver_and_latest_wins(spark):
    bronze = bronze_from_records(_records(spark, _rows()))
    silver = cleaning.silver_bars(bronze).collect()
    # '10.0' and '10.00' are one row; the revised close keeps both versions.
    assert len(silver) == 3
    latest = cleaning.latest_snapshot_wins(cleaning.valid_records(bronze)).orderBy("trade_date").collect()
    assert [(r.trade_date.day, r.close, r.source_file) for r in latest] == [(2, 10.0, F2), (3, 11.000001, F2)]
    assert latest[1].open is None
    as_of = cleaning.bars_as_of(cleaning.valid_records(bronze), F.lit(dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)))
    assert sorted(r.close for r in as_of.collect()) == [10.0, 11.0]


def test_rejected_rows_cover_every_invalid_record_once(spark):
    bronze = bronze_from_records(_records(spark, _rows()))
    rejected = {(r.source_file, r.line_no): r.reason for r in cleaning.rejected_rows(bronze).collect()}
    assert rejected == {(F1, 1): "no_date", (F1, 4): "no_date", (F1, 5): "bad_close", (F2, 1): "no_date"}


def test_order_and_repeats_change_nothing(spark):
    rows = _rows()
    a = cleaning.latest_snapshot_wins(cleaning.valid_records(bronze_from_records(_records(spark, rows))))
    b = cleaning.latest_snapshot_wins(
        cleaning.valid_records(bronze_from_records(_records(spark, list(reversed(rows)) + rows).repartition(3)))
    )
    assert sorted(a.collect()) == sorted(b.collect())


def test_stage_positional_swaps_by_default(spark):
    bronze = bronze_from_records(_records(spark, _rows()))
    default = cleaning.stage_positional(bronze, "AAAA3").where("trade_date = '2024-01-02'").collect()
    assert {(r.open, r.close) for r in default} == {(10.0, 9.8)}
    right = cleaning.stage_positional(bronze, "AAAA3", cleaning.LANDED_FIELD_ORDER)
    assert {(r.open, r.close) for r in right.where("trade_date = '2024-01-02'").collect()} == {(9.8, 10.0)}
