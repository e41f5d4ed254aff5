"""Benchmark decontamination by winnowing.

A benchmark item is a set of windows of words, and a document is hit wherever one of
them occurs. Comparing every window of every document would be wasteful, so both
sides keep fingerprints only: of each run of short grams as long as a window, the one
with the smallest hash. Two texts that share a window share its fingerprint, so no
occurrence is missed. Documents look their fingerprints up in a bit filter of the
benchmark's, extend the few hits to whole windows, and join those with the
benchmark's. The filter's size is fixed; a larger benchmark only lets more windows
through to the join, which alone decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm import words as W
from barlake.llm.shared import bit_filters, marked

WINDOW = 13
GRAM = 5


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every run of ``size`` values, in a few passes of doubling length."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def fingerprints(hashes: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the grams that are the smallest in some run of grams filling ``window`` words.

    Windows shorter than a gram are their own fingerprints.
    """
    gram = min(GRAM, window)
    starts = W.window_starts(bounds, gram)
    grams = W.window_hashes(hashes, starts, gram)
    run = window - gram + 1
    if run == 1 or len(grams) < run:
        return starts, grams
    least = _slide(grams, run, np.minimum)
    edge = np.zeros(run - 1, np.uint64)
    kept = _slide(np.concatenate([edge, least, edge]), run, np.maximum) == grams
    return starts[kept], grams[kept]


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every window of every item: ``item_id``, its ``width`` in words, ``hash``, and the ``prints`` of its fingerprints.

    An item shorter than ``window`` is one window; one without words, or null, has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in W.text_blocks(batches):
            hashes, ends = W.words(W.LOWER[data], bounds, W.ALPHANUMERIC)
            for row, (low, high) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                width = min(window, int(high - low))
                if not width:
                    continue
                own = np.array([0, high - low])
                found = W.window_hashes(hashes[low:high], np.arange(high - low - width + 1), width)
                prints = W.signed(np.unique(fingerprints(hashes[low:high], own, width)[1]))
                n = len(found)
                yield pa.record_batch(
                    [rows.column("item_id").take(pa.array(np.full(n, row))), pa.array(np.full(n, width, np.int32)), pa.array(W.signed(found)), pa.array([prints] + [[]] * (n - 1), pa.list_(pa.int64()))],
                    ["item_id", "width", "hash", "prints"],
                )

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(cut, f"item_id {kind}, width int, hash long, prints array<long>")


def _candidates(hashes: np.ndarray, bounds: np.ndarray, width: int, marks: np.ndarray) -> np.ndarray:
    """First words of the windows that hold a fingerprint which the filter knows."""
    starts, prints = fingerprints(hashes, bounds, width)
    hit = starts[marked(marks, prints)]
    text = np.searchsorted(bounds, hit, side="right") - 1
    reach = hit[:, None] - np.arange(width - min(GRAM, width) + 1)
    return np.unique(reach[(reach >= bounds[text][:, None]) & (reach + width <= bounds[text + 1][:, None])])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where documents repeat benchmark items.

    Returns for each distinct ``doc_id`` and text (``text_hash``): ``n_words``, ``n_hit`` words inside any occurrence
    of a window, the ``hits`` as ``{start, width}`` in words, and the ``item_ids`` that occur. Rows that repeat
    exactly give one row; a null text has no words. Word identity rests on 64-bit hashes.
    """
    windows = benchmark_windows(benchmark, window)
    filters = docs.sparkSession.sparkContext.broadcast(bit_filters(windows.select("width", F.explode("prints").alias("print")), "width", "print"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in W.text_blocks(batches):
            hashes, ends = W.words(W.LOWER[data], bounds, W.ALPHANUMERIC)
            starts, widths, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
            for width, marks in filters.value.items():
                first = _candidates(hashes, ends, width, marks)
                starts.append(first)
                widths.append(np.full(len(first), width, np.int32))
                found.append(W.window_hashes(hashes, first, width))
            first = np.concatenate(starts)
            order = np.argsort(first, kind="stable")
            first = first[order]
            text = np.searchsorted(ends, first, side="right") - 1
            spots = pa.StructArray.from_arrays(
                [pa.array((first - ends[text]).astype(np.int32)), pa.array(np.concatenate(widths)[order]), pa.array(W.signed(np.concatenate(found)[order]))], ["start", "width", "hash"]
            )
            spots = pa.ListArray.from_arrays(pa.array(np.searchsorted(first, ends).astype(np.int32)), spots)
            yield pa.record_batch([rows.column("doc_id"), rows.column("text_hash"), pa.array(np.diff(ends)), spots], ["doc_id", "text_hash", "n_words", "spots"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        search, f"doc_id {kind}, text_hash long, n_words long, spots array<struct<start: int, width: int, hash: long>>"
    )
    items = windows.select("item_id", F.col("width").alias("item_width"), F.col("hash").alias("item_hash")).distinct()
    spots = found.select("doc_id", "text_hash", "n_words", F.explode_outer("spots").alias("spot"))
    matched = spots.join(items, (F.col("spot.hash") == F.col("item_hash")) & (F.col("spot.width") == F.col("item_width")), "left")
    hit = F.when(F.col("item_hash").isNotNull(), F.struct("spot.start", "spot.width"))
    grouped = matched.groupBy("doc_id", "text_hash", "n_words").agg(F.array_sort(F.collect_set(hit)).alias("hits"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, at: F.struct(
            (done["n"] + F.greatest(F.lit(0), at["start"] + at["width"] - F.greatest(done["end"], at["start"]))).alias("n"),
            F.greatest(done["end"], at["start"] + at["width"]).alias("end"),
        ),
        lambda done: done["n"].cast("long"),
    )
    return grouped.withColumn("n_hit", covered)


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words") -> Column:
    """At least a twentieth of the words stand in benchmark windows."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged.

    A null or empty text is not; of rows that share an id each is judged by its own text.
    """
    bad = benchmark_hits(docs, benchmark, window).where(is_contaminated()).select("doc_id", "text_hash").alias("bad")
    same = F.col("docs.doc_id").eqNullSafe(F.col("bad.doc_id")) & (F.xxhash64("docs.text") == F.col("bad.text_hash"))
    return docs.alias("docs").join(bad, same, "left_anti")
