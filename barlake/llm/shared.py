"""What distributed steps share: settled intermediate results and bit filters of fixed size."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILTER_BITS = 25


def _checkpoint_dir(spark: SparkSession) -> str:
    if not spark.sparkContext.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def settled(rows: DataFrame) -> DataFrame:
    """The rows computed once and kept in the cluster's checkpoint folder, so that a lost executor costs no recomputation."""
    _checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Like ``settled``, but as Parquet, so that plans start from the real size.

    A checkpoint hands on the size estimated for its plan. In loops of joins the estimates multiply until planning takes longer than the work.
    """
    path = f"{_checkpoint_dir(rows.sparkSession)}/stored-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def bit_filters(rows: DataFrame, group: str, value: str, bits: int = FILTER_BITS) -> dict[int, np.ndarray]:
    """For each ``group`` a table of ``2 ** bits`` bits that marks the long values of the group's rows.

    Spark gathers the marks, so at most ``2 ** bits / 64`` rows a group come to the driver, however many values there are.
    """
    at = F.col(value).bitwiseAND((1 << bits) - 1)
    words = rows.groupBy(F.col(group).alias("group"), F.shiftright(at, 6).alias("word"))
    found = words.agg(F.bit_or(F.expr(f"shiftleft(1L, cast({value} & 63 as int))")).alias("marks")).toArrow()
    key, word, marks = (found[c].to_numpy() for c in ("group", "word", "marks"))
    tables = {int(k): np.zeros(1 << (bits - 6), np.uint64) for k in np.unique(key)}
    for k, table in tables.items():
        table[word[key == k]] = marks[key == k].view(np.uint64)
    return tables


def marked(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which 64-bit values the table may hold; it never misses one that it holds."""
    at = values & np.uint64(len(table) * 64 - 1)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
