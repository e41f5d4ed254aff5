"""Publishing the stored layers for SQL users: named tables over their files, and models kept by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.plans import batch, decisions, layers
from barlake.schemas import AUDIT_TEXT_SCHEMA, GOLD_COLUMNS, QUARANTINE_SCHEMA
from barlake.sources import tables

GOLD_BY_SQL = """
SELECT ticker, trade_date, open, high, low, close, volume,
  (try_divide(close, lag(close) OVER bars) - 1) * 100 AS return_pct,
  avg(close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sma_7
FROM stored_silver
WINDOW bars AS (PARTITION BY ticker ORDER BY trade_date)
"""


def publish_layers(spark: SparkSession, store: layers.Store, namespace: str) -> None:
    """Name the files of all layers and of the decision audit in one namespace, without copying them."""
    tables.create_namespace(spark, namespace)
    for layer in ("bronze", "silver", "gold"):
        columns = layers.stored_schema(layer).toDDL()
        tables.register_external_table(spark, f"{namespace}.{layer}", store.path(layer), store.fmt, columns, [layers.PART])
    for name, layer, schema in (("quarantine", "quarantine", QUARANTINE_SCHEMA), ("decision_audit", "audit", AUDIT_TEXT_SCHEMA)):
        tables.register_external_table(spark, f"{namespace}.{name}", store.path(layer), store.fmt, schema.toDDL())


def namespace_report(spark: SparkSession, namespace: str) -> DataFrame:
    """Rows and distinct tickers of every table that the namespace lists, read through its name."""
    listed = [r.tableName for r in tables.list_tables(spark, namespace).where("not isTemporary").collect()]
    counted = [
        spark.table(f"{namespace}.{name}").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ticker").alias("tickers")).select(F.lit(name).alias("table_name"), "rows", "tickers")
        for name in listed
    ]
    return reduce(DataFrame.unionByName, counted)


def publish_market_tables(spark: SparkSession, tables_dir: str, namespace: str = "market_layers", root: str | None = None) -> DataFrame:
    """Build all layers, publish them with the decision audit, and report what SQL users find."""
    store = layers.fresh_store(spark, "publish", root)
    layers.write_bronze(batch.landed_records(spark, tables_dir), store)
    layers.build_models(spark, store)
    decisions.adopt_audit(spark, tables_dir, store.path("audit"))
    publish_layers(spark, store, namespace)
    return namespace_report(spark, namespace)


def materialize_gold(spark: SparkSession, tables_dir: str, name: str = "market_models.gold", root: str | None = None) -> DataFrame:
    """Refresh a gold table that the catalog owns from a SQL query over a view of stored silver."""
    store = layers.fresh_store(spark, "models", root)
    layers.write_bronze(batch.landed_records(spark, tables_dir), store)
    layers.build_silver(spark, store)
    tables.create_namespace(spark, name.split(".")[0], store.path("owned"))
    tables.view_over_path(spark, "stored_silver", store.path("silver"), store.fmt)
    return tables.materialize_table(spark.sql(GOLD_BY_SQL), name, store.fmt).select(*GOLD_COLUMNS)
