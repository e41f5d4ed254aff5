"""CSV snapshots, positional staging and stored-table helpers."""

import os

import pytest

from barlake.sources import tables
from barlake.sources.landing import (
    drop_header_rows,
    read_csv_positional,
    read_csv_snapshots,
    snapshot_glob,
)

HEADER = "Date,Close,High,Low,Open,Volume\n"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def _snapshot(root, ticker, stamp, body, header=HEADER):
    path = os.path.join(root, "stock_prices", ticker, f"{ticker}_{stamp}.csv")
    _write(path, header + body)
    return path


def test_csv_snapshots_read_with_lineage(spark, tmp_path):
    # Made-up snapshot with the provider's second header line.
    body = ",AAAA3.SA,AAAA3.SA,AAAA3.SA,AAAA3.SA,AAAA3.SA\n2024-01-02,10.0,10.5,9.5,9.8,100\n2024-01-03,11.0,11.2,10.0,10.1,200\n"
    path = _snapshot(str(tmp_path), "AAAA3", "20240103_1900", body)
    rows = read_csv_snapshots(spark, [path]).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [1, 2, 3]
    assert {r.source_file for r in rows} == {"stock_prices/AAAA3/AAAA3_20240103_1900.csv"}
    assert rows[0].date is None and rows[0].close == "AAAA3.SA"
    assert rows[2].close == "11.0" and rows[2].open == "10.1"


def test_csv_files_with_another_header_order_fail_the_read(spark, tmp_path):
    root = str(tmp_path)
    a = _snapshot(root, "AAAA3", "20240103_1900", "2024-01-02,10.0,10.5,9.5,9.8,100\n")
    b = _snapshot(
        root, "BBBB4", "20240103_1900", "2024-01-02,9.8,10.5,9.5,10.0,100\n", header="Date,Open,High,Low,Close,Volume\n"
    )
    with pytest.raises(Exception):
        read_csv_snapshots(spark, [a, b]).collect()


def test_positional_read_and_header_filter(spark, tmp_path):
    body = ",AAAA3.SA,AAAA3.SA,AAAA3.SA,AAAA3.SA,AAAA3.SA\n2024-01-02,10.0,10.5,9.5,9.8,100\n"
    path = _snapshot(str(tmp_path), "AAAA3", "20240103_1900", body)
    staged = drop_header_rows(read_csv_positional(spark, os.path.dirname(path)))
    assert [tuple(r) for r in staged.collect()] == [("2024-01-02", "10.0", "10.5", "9.5", "9.8", "100")]


def test_replace_table_swaps_and_keeps_old_version(spark, tmp_path):
    path = str(tmp_path / "t")
    assert tables.replace_table(spark.range(3), path) == ""
    old = tables.replace_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 5
    assert spark.read.parquet(old).count() == 3


def test_view_and_materialized_table(spark, tmp_path):
    path = str(tmp_path / "v")
    spark.range(4).write.parquet(path)
    tables.view_over_path(spark, "numbers_view", path)
    assert spark.sql("SELECT count(*) AS n FROM numbers_view").first().n == 4
    got = tables.materialize_table(spark.table("numbers_view").where("id > 1"), "numbers_table")
    assert got.count() == 2
    assert tables.preview_table(got, 1).count() == 1


def test_many_snapshot_files_are_listed_by_few_tasks(spark, tmp_path):
    for i in range(80):
        _snapshot(str(tmp_path), f"T{i}", "20240103_1900", "2024-01-02,10.0,10.5,9.5,9.8,100\n")
    tracker, group = spark.sparkContext.statusTracker(), "listing-of-snapshots"
    spark.sparkContext.setJobGroup(group, "")
    try:
        records = read_csv_snapshots(spark, snapshot_glob(str(tmp_path)))
        jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(group)]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tasks = [tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds]
    assert tasks and max(tasks) <= 4 * spark.sparkContext.defaultParallelism
    assert records.count() == 80
