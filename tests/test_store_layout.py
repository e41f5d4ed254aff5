"""Stored layers and landed snapshots of many tickers: bounded folders, and no neighbour lost."""

import datetime as dt

from pyspark.sql import functions as F

from barlake.plans import layers
from barlake.schemas import BAR_COLUMNS, LINEAGE_BAR_COLUMNS


def bars(spark, tickers, close):
    """One made-up bar for each ticker."""
    return tickers.select(
        "ticker", F.lit("2024-05-31").cast("date").alias("trade_date"), *[F.lit(close).cast("double").alias(c) for c in ("open", "high", "low", "close", "volume")],
        F.lit("2024-06-01").cast("timestamp").alias("snapshot_at"), F.lit("made-up.csv").alias("source_file"),
    ).select(*LINEAGE_BAR_COLUMNS)


def test_many_tickers_share_a_bounded_number_of_folders(spark, tmp_path):
    store = layers.Store(str(tmp_path))
    tickers = spark.range(1000).select(F.concat(F.lit("T"), "id").alias("ticker")).unionByName(spark.createDataFrame([("",)], "ticker string"))
    layers.write_layer(bars(spark, tickers, 1), store, "silver", ["ticker", "trade_date"])
    folders = lambda: {f.name for f in (tmp_path / "silver").glob("part_ticker=*")}
    assert len(folders()) <= layers.FOLDERS
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "silver").rglob("*.parquet")}

    layers.rewrite_tickers(bars(spark, tickers.where("ticker in ('', 'T7')"), 2), store, "silver", ["ticker", "trade_date"])
    stored = {r.ticker: r.close for r in store.read(spark, "silver", BAR_COLUMNS).collect()}
    assert stored == {r.ticker: 2.0 if r.ticker in ("", "T7") else 1.0 for r in tickers.collect()}
    kept = [f for f, at in files.items() if f.exists() and f.stat().st_mtime_ns == at]
    assert len({f.parent for f in kept}) >= len(folders()) - 2
