"""Numbering the rows of groups of any size without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.shared import stored


def placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows with ``tree``, a number that its group alone has, ``rank``, their place 0, 1, ... in it by ``order``, and its ``size``.

    Nulls come first, in ``group`` too, whose null rows are a group like any other. Equal rows follow each other in any order.
    Rows are dealt out by ranges of group and order, so a large group spans many tasks. What is added up over its
    whole length is one row for each of these tasks.
    """
    keys = [group, *order]
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    kept = stored(ranges.withColumn("at", F.monotonically_increasing_id()))
    # The number's upper bits are the task's, the others count its rows.
    task = F.shiftright("at", 33)
    runs = kept.groupBy(group, task.alias("task")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col(group).alias("run_group"), "task", "first",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("rows").over(whole).alias("size"), F.min("first").over(whole).alias("tree"),
    )
    found = kept.join(runs, F.col(group).eqNullSafe(F.col("run_group")) & (task == F.col("task")))
    return found.select(*rows.columns, "tree", (F.col("before") + F.col("at") - F.col("first")).alias("rank"), "size")
