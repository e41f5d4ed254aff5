"""Physical plan shape: shuffles, pushdown and Python stages."""

import pyarrow.parquet as pq

from barlake.operators import versions
from barlake.plans import batch, layers
from barlake.schemas import RECORD_SCHEMA
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_shuffles_twice_and_stays_in_the_jvm(spark):
    plan = _plan(batch.gold_performance(spark, data_dir("sf0.01")))
    # One exchange for the per-session dedup, one for the per-ticker window.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    df = batch.count_by_ticker(spark, data_dir("sf0.01"))
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "ReadSchema: struct<source_file:string>" in formatted


def test_recursive_indicators_reuse_the_window_partitioning(spark):
    plan = _plan(batch.decision_inputs(spark, data_dir("sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "FlatMapGroupsInPandas" in plan
    assert "BatchEvalPython" not in plan


def test_symbol_filter_runs_before_the_window(spark):
    df = batch.ticker_history(spark, data_dir("sf0.01"), " qbrx11.sa")
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    window_at = optimized.find("Window")
    filter_at = optimized.rfind("QBRX11")
    assert window_at != -1 and filter_at > window_at


def test_symbol_read_pushes_a_path_filter_to_the_scan(spark):
    df = batch.ticker_history(spark, data_dir("sf0.01"), " qbrx11.sa")
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "StringContains(source_file,stock_prices/QBRX11/)" in formatted


def test_signals_compute_only_what_the_rule_reads(spark):
    plan = _plan(batch.signal_history(spark, data_dir("sf0.01")))
    assert "band_" not in plan and "rsi_14" not in plan and "stddev" not in plan


def test_records_are_typed_without_date_patterns(spark):
    # Reading dates and download minutes by a pattern took most of the time of every load.
    assert "gettimestamp" not in _plan(batch.typed(spark, data_dir("sf0.01"))).lower()


def test_stored_prices_have_no_dictionaries(spark, tmp_path):
    rows = [("stock_prices/AB/AB_20240116_1001.csv", n, None, "2024-01-02", f"{n}.5", "3", "1", "2", f"{n}") for n in range(1, 50)]
    order = ["source_file", "line_no", "landed_at", "date", "close", "high", "low", "open", "volume"]
    records = spark.createDataFrame(rows, ", ".join(f"{c} {RECORD_SCHEMA[c].dataType.simpleString()}" for c in order))
    store = layers.Store(str(tmp_path))
    layers.write_bronze(records, store)
    (file,) = (tmp_path / "bronze").rglob("*.parquet")
    group = pq.ParquetFile(file).metadata.row_group(0)
    columns = [group.column(i) for i in range(group.num_columns)]
    held = {c.path_in_schema for c in columns if c.has_dictionary_page or any("DICTIONARY" in e for e in c.encodings)}
    assert "source_file" in held and not held & {"open", "high", "low", "close", "volume"}


def test_bar_versions_shuffle_the_records_once(spark):
    plan = _plan(versions.bar_versions(batch.typed(spark, data_dir("sf0.001"))))
    assert plan.count("Exchange hashpartitioning") == 1
