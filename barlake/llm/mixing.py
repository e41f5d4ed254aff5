"""Mixing sources to target sizes by balanced sampling with the cube method.

A source that is to give ``copies + chance`` times its words gives every document ``copies`` times, and each once more
with probability ``chance``. The cube method settles these chances: it moves those of three documents at a time along the
one direction that changes neither their expected words nor their expected number, until one of them is 0 or 1. So both
totals hold exactly up to the last two documents of a source, and only these are left to be landed by rounding.

Blocks of documents are settled side by side. Each leaves at most two open, which meet in fewer blocks in the next
pass. Documents that are long for their source go first, in one block of at most ``1 / LONG`` of them, and what their rounding
misses is added to the chances of the others. The random numbers are hashes of the ids, so a mix can be made again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.shared import stored
from barlake.llm.words import SPACED, spans, text_blocks

#: Share of its source's words from which on a document is settled with the long ones.
LONG = 1 / 1000
#: Documents that one task settles at once.
BLOCK = 2_000


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words between white space in the whole text; null has none."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches):
            starts, _ = spans(data, bounds, SPACED)
            sizes = np.diff(np.searchsorted(starts, bounds))
            yield pa.record_batch([rows.column("doc_id"), rows.column("source"), pa.array(sizes, pa.int64())], ["doc_id", "source", "size"])

    narrow = docs.select("doc_id", "source", "text")
    return narrow.mapInArrow(counted, narrow.drop("text").withColumn("size", F.lit(0).cast("long")).schema)


def target_sizes(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with the ``target`` of each.

    All targets make ``share`` times all words, dealt by weight. None is above ``most`` times its source's size; what is
    cut off there goes to the others by weight. A mix names its sources, so one task can hold their list.
    """
    cap = most * F.col("source_size")
    fill = Window.orderBy(cap / F.col("weight"), "source")
    # In this order the sources before one that stays below its cap are exactly those that are cut off.
    before, rest = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    leveled = sources.withColumn("level", left / F.sum("weight").over(rest))
    open_ = F.when(F.col("level") * F.col("weight") < cap, F.col("level"))
    level = F.first(open_, ignorenulls=True).over(Window.orderBy(cap / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return leveled.withColumn("target", F.coalesce(F.least(cap, level * F.col("weight")), cap)).drop("level")


def settle(sizes: list[int], chances: list[float], draws: list[float]) -> list[int]:
    """Move ``chances`` in place until at most two of them, whose places are returned, lie between 0 and 1.

    Neither the sum of all chances nor that of chance times size changes, and the expected value of each stays what it was.
    """
    active = []
    for i, draw in enumerate(draws):
        if 0 < chances[i] < 1:
            active.append(i)
        while len(active) == 3 or (len(active) == 2 and sizes[active[0]] == sizes[active[1]]):
            if len(active) == 3:
                a, b, c = (sizes[k] for k in active)
                moves = [b - c, c - a, a - b] if not a == b == c else [1.0, -1.0, 0.0]
            else:
                moves = [1.0, -1.0]
            steps = [(k, m) for k, m in zip(active, moves) if m]
            up, upper = min(((1 - chances[k]) / m if m > 0 else -chances[k] / m, k) for k, m in steps)
            down, lower = min((chances[k] / m if m > 0 else (chances[k] - 1) / m, k) for k, m in steps)
            step, last = (up, upper) if draw * (up + down) < down else (-down, lower)
            draw = draw * 8191 % 1  # the lower bits of the same hash, for another step
            for k, m in steps:
                chances[k] = min(1.0, max(0.0, chances[k] + step * m))
            chances[last] = float(round(chances[last]))
            active = [k for k in active if 0 < chances[k] < 1]
    return active


def land(sizes: list[int], chances: list[float], active: list[int], tolerance: float) -> list[float]:
    """The chances with the open ones rounded so that the words miss their total by the least.

    In a small source one document can still weigh much. There documents are exchanged, one or two at a time,
    until the total is met within ``tolerance`` words or no exchange comes closer.
    """
    size, chosen = np.array(sizes, float), np.array(chances)
    missed = 0.0
    for k in active:
        up = missed + (chosen[k] - 1) * size[k]
        down = missed + chosen[k] * size[k]
        chosen[k], missed = (1.0, up) if abs(up) < abs(down) else (0.0, down)
    while abs(missed) > tolerance:
        # What the total gains when a document changes sides; the last entry changes none.
        moves = np.append(size * (1 - 2 * chosen), 0.0)
        order = np.argsort(moves, kind="stable")
        near = np.searchsorted(moves[order], missed - moves)
        pairs = [(np.arange(len(moves)), order[np.clip(near + step, 0, len(size))]) for step in (-1, 0)]
        one, other = (np.concatenate(side) for side in zip(*pairs))
        left = np.where(one == other, np.inf, np.abs(missed - moves[one] - moves[other]))
        best = int(np.argmin(left))
        if left[best] >= abs(missed):
            break
        missed -= moves[one[best]] + moves[other[best]]
        for k in {int(one[best]), int(other[best])} - {len(size)}:
            chosen[k] = 1 - chosen[k]
    return chosen.tolist()


def _settled(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Rows with their chances settled, each group in one task. None stays open in a source of one block."""

    def settled(table: pa.Table) -> pa.Table:
        # The longest first, so that those left to be rounded are short.
        table = table.sort_by([("size", "descending"), ("draw", "ascending")])
        sizes, chances = table["size"].to_pylist(), table["chance"].to_pylist()
        active = settle(sizes, chances, table["draw"].to_pylist())
        if table["blocks"][0].as_py() == 1:
            chances = land(sizes, chances, active, table["target"][0].as_py() / 1000)
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chances, pa.float64()))

    return rows.groupBy(*groups).applyInArrow(settled, rows.schema)


def mixed_sources(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Every document with the words ``taken`` of it, so that each source gives about its ``target``.

    ``sizes`` comes from :func:`word_counts`, ``targets`` from :func:`target_sizes`. A document is taken whole, no, one or more
    times, at most as often as its source's target is times its size, rounded up. Those without words give none. A null source is a source.
    Repeated rows count each; without rows the result is empty.
    """
    wanted = stored(targets).select(F.col("source").alias("of"), "source_size", "target")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A share that only rounding keeps from a whole number is one.
    copies = F.floor(times + 1e-9)
    chance = F.greatest(times - copies, F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 11) / float(1 << 53)
    rows = sizes.join(wanted, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), chance.alias("chance"), draw.alias("draw"), F.lit(1).cast("long").alias("blocks")
    )
    is_long = F.col("size") > LONG * F.col("source_size")
    sure = (F.col("size") == 0) | (F.col("chance") == 0)
    rows = stored(rows)
    long = stored(_settled(rows.where(is_long & ~sure), ["source"]))
    given = long.groupBy(F.col("source").alias("of")).agg(F.sum(F.col("size") * F.col("chance")).alias("given"))
    short = rows.where(~is_long & ~sure)
    totals = short.groupBy(F.col("source").alias("by")).agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
    left = F.col("target") - F.col("copies") * F.col("source_size") - F.coalesce("given", F.lit(0.0))
    spread = stored(totals.join(given, F.col("by").eqNullSafe(F.col("of")), "left").select("by", "words", "rows", "given"))
    open_rows = short.join(spread, F.col("source").eqNullSafe(F.col("by"))).select(
        *[c for c in rows.columns if c not in ("chance", "blocks")],
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), left / F.col("words"))).alias("chance"), F.ceil(F.col("rows") / BLOCK).alias("blocks"),
    ).select(*rows.columns)
    done = [rows.where(sure).withColumn("chance", F.lit(0.0)), long]
    blocks = spread.agg(F.max("rows")).first()[0]
    blocks = -(-(blocks or 0) // BLOCK)
    while blocks:
        block = F.pmod(F.xxhash64("draw", "blocks"), F.col("blocks")).alias("block")
        passed = stored(_settled(open_rows.withColumn("block", block), ["source", "block"]).drop("block"))
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(passed.where(~is_open))
        # Two documents of each block stay open.
        open_rows = passed.where(is_open).withColumn("blocks", F.ceil(2 * F.col("blocks") / BLOCK))
        blocks = -(-2 * blocks // BLOCK) if blocks > 1 else 0
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * (F.col("copies") + F.col("chance").cast("long"))).alias("taken"))
