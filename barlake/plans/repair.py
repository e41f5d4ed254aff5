"""Repairing quarantined records whose only fault is a date written day first.

Some downloads write every date as ``dd/MM/yyyy``, so silver rejects the whole file. Here such
records are typed with the date they mean, merged into silver like any late download, and taken
out of quarantine.

Two stored tables change, and a run can stop between them. Silver comes first and the merge gives the same
rows however often it is repeated, so a new run finds the records still in quarantine and finishes the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.parsing import parse_day_first_text
from barlake.operators.cleaning import is_valid, typed_records
from barlake.plans import batch, layers
from barlake.schemas import LINEAGE_BAR_COLUMNS, QUARANTINE_SCHEMA
from barlake.sources import tables

_RECORD = ["source_file", "line_no"]


def day_first_records(bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """The quarantined records that are valid once their date is read day first, typed with that date."""
    dated = bronze.withColumn("day", parse_day_first_text("date")).where(F.col("day").isNotNull())
    typed = typed_records(dated.withColumn("date", F.date_format("day", "yyyy-MM-dd"))).where(is_valid())
    return typed.join(quarantine.select(*_RECORD).distinct(), _RECORD, "left_semi")


def repair_quarantine(spark: SparkSession, store: layers.Store) -> None:
    """Move every repairable record of the store from quarantine to silver. Running it again changes nothing."""
    path = store.path("quarantine")
    tables.finish_replace(spark, path)
    quarantine = tables.read_stored(spark, path, store.fmt, QUARANTINE_SCHEMA)
    repaired = day_first_records(layers.read_bronze(spark, store), quarantine).persist()
    try:
        if repaired.isEmpty():
            return
        layers.merge_silver(spark, store, repaired)
        left = quarantine.join(repaired.select(*_RECORD).distinct(), _RECORD, "left_anti")
        tables.replace_table(left.select(*quarantine.columns), path, store.fmt, None, ["ticker", *_RECORD])
    finally:
        repaired.unpersist()


def recover_quarantined_bars(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build silver and its quarantine, move the repairable records over, and return silver."""
    store = layers.fresh_store(spark, "repair", root)
    layers.write_bronze(batch.landed_records(spark, tables_dir), store)
    layers.build_silver(spark, store)
    repair_quarantine(spark, store)
    return store.read(spark, "silver", LINEAGE_BAR_COLUMNS)
