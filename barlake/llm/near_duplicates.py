"""Near duplicates by a chosen-path set similarity join.

A text is the set of its runs of five words. Independent trees sort the sets into
nodes by their minwise tokens: two sets agree on one with a probability equal to their
similarity, so a tree of ``depth`` tokens keeps a pair together with ``similarity ** depth``.
There are as many trees as it takes to miss a link at the threshold once in four million:
sixteen of three tokens at 85 %. Inside a small node all whole sets are compared, so a link
never rests on an estimate.

A node that is too heavy to compare at once is first dealt out to parts that share one set,
which connects near copies. Sets that stay apart from a heavy node's main group are then
compared with all of it if they are few. If they are many, the node's sets are sorted anew
by longer paths of fresh tokens, again with as many trees as that length takes. So recall
does not fall with the depth that a crowd of similar texts needs.

Equal sets are one vertex from the start, and nodes hand on links that span their
groups instead of all pairs, so the work does not grow with the square of a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm import words as W
from barlake.llm.components import connected_components
from barlake.llm.shared import bit_filters, marked, stored

SHINGLE = 5
#: Tokens of a path in the first trees, and how many more those have that sort heavy nodes anew.
ROOT = 3
DEEPER = 4
#: Share of links at the threshold that all trees of one depth together may miss.
MISSED = 1 / 4_000_000
#: Shingles of all members together up to which a node is compared as a whole; a pair always is.
NODE_WEIGHT = 1 << 18


def trees_needed(depth: int, percent: int) -> int:
    """Trees of ``depth`` tokens after which sets of this similarity have met in one, but for ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log1p(-((min(percent, 99) / 100) ** depth)))


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's shingles, and the bounds of each text's own; a text of fewer words is one shingle."""
    hashes, ends = W.words(W.LOWER[data], bounds, W.SPACED)
    starts, counts = W.window_starts(ends, SHINGLE), np.diff(ends)
    found, at = [W.window_hashes(hashes, starts, SHINGLE)], [starts]
    for size in range(1, SHINGLE):
        first = ends[:-1][counts == size]
        found.append(W.window_hashes(hashes, first, size))
        at.append(first)
    at = np.concatenate(at)
    text = np.searchsorted(ends, at, side="right") - 1
    order = np.argsort(text, kind="stable")
    text, found = text[order], np.concatenate(found)[order]
    keys = found ^ W.mixed(text.astype(np.uint64) + np.uint64(1))
    sort = np.argsort(keys)
    keep = np.ones(len(keys), bool)
    keep[sort[1:][keys[sort[1:]] == keys[sort[:-1]]]] = False
    return found[keep], np.searchsorted(text[keep], np.arange(len(bounds)))


def _tree_nodes(found: np.ndarray, first: np.ndarray, depth: int, trees: int) -> np.ndarray:
    """The node of each set in each tree; the sets' shingles start at ``first``."""
    factors = np.random.default_rng([11, depth]).integers(0, 2**63, (trees, depth), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    nodes = np.empty((len(first), trees), np.uint64)
    for tree, path in enumerate(factors):
        node = np.full(len(first), depth << 32 | tree, np.uint64)
        for factor in path:
            node = W.mixed(node ^ np.minimum.reduceat(found * factor, first))
        nodes[:, tree] = node
    return nodes


def _lists(values: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(W.signed(values.reshape(-1))), values.shape[1]).cast(pa.list_(pa.int64()))


def _described(batches: Iterator[pa.RecordBatch], depth: int, trees: int) -> Iterator[pa.RecordBatch]:
    """Size, identity and nodes of every text's set."""
    for rows, data, bounds in W.text_blocks(batches):
        found, ends = shingle_sets(data, bounds)
        sizes = np.diff(ends)
        filled, first = np.flatnonzero(sizes), ends[:-1][sizes > 0]
        identity, nodes = np.zeros(len(sizes), np.uint64), np.zeros((len(sizes), trees), np.uint64)
        if len(filled):
            identity[filled] = W.mixed(np.add.reduceat(W.mixed(found), first) + np.uint64(3) * np.bitwise_xor.reduceat(found, first))
            nodes[filled] = _tree_nodes(found, first, depth, trees)
        yield pa.record_batch([rows.column("doc_id"), pa.array(sizes), pa.array(W.signed(identity)), _lists(nodes)], ["doc_id", "n_shingles", "set_id", "nodes"])


def _sorted_anew(batches: Iterator[pa.RecordBatch], depth: int, trees: int) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in W.text_blocks(batches):
        found, ends = shingle_sets(data, bounds)
        filled = np.diff(ends) > 0
        if filled.any():
            yield pa.record_batch([rows.column("doc").filter(pa.array(filled)), _lists(_tree_nodes(found, ends[:-1][filled], depth, trees))], ["doc", "nodes"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in W.text_blocks(batches):
        found, ends = shingle_sets(data, bounds)
        yield pa.record_batch([rows.column("doc"), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(W.signed(found)))], ["doc", "shingles"])


def _read_again(texts: DataFrame, sets: DataFrame, chosen: DataFrame, read: Callable, column: str) -> DataFrame:
    """``set_id`` of each chosen set with what ``read`` makes of its text."""
    active = stored(chosen.select("set_id").distinct().join(sets.select("set_id", "doc_id"), "set_id").select("set_id", F.xxhash64("doc_id").alias("doc"), F.lit(0).alias("all")))
    known = texts.sparkSession.sparkContext.broadcast(bit_filters(active, "all", "doc").get(0, np.zeros(1, np.uint64)))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return read(b.filter(pa.array(marked(known.value, b.column("doc").to_numpy().view(np.uint64)))) for b in batches)

    found = texts.select("text", F.xxhash64("doc_id").alias("doc")).mapInArrow(wanted, f"doc long, {column} array<long>")
    return active.select("set_id", "doc").join(found, "doc").select("set_id", column)


def _weighed(front: DataFrame, weight: int) -> DataFrame:
    """The rows of nodes that hold several sets, with the node's ``weight``, its first set and whether it is too ``large`` to compare.

    A node of the same members as another one, which similar trees often have, is left out.
    """
    sizes = front.groupBy("node").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("weight"), F.expr("bit_xor(xxhash64(set_id))").alias("who"), F.min("set_id").alias("leader"))
    once = sizes.where("members > 1").groupBy("members", "weight", "who").agg(F.min(F.struct("node", "leader")).alias("first"))
    return front.join(once.select("first.*", "weight", ((F.col("members") > 2) & (F.col("weight") > weight)).alias("large")), "node")


def _dealt(rows: DataFrame, common: Column, weight: int) -> DataFrame:
    """``node`` and ``set_id`` with each node dealt out to parts of about ``weight``; every part holds the ``common`` sets."""
    parts = F.ceil(F.col("weight") / weight)
    own = F.when(common, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("set_id"), parts)))
    return rows.select("node", "set_id", F.explode(own).alias("part")).select(F.xxhash64("node", "part").alias("node"), "set_id")


def _main_groups(large: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of heavy nodes that links do not connect yet: whether a set is ``apart`` from its node's main group, and the weight of all that are."""
    roots = connected_components(links).select(F.col("node").alias("set_id"), "root")
    placed = stored(large.join(roots, "set_id", "left").select("node", "set_id", "n_shingles", "weight", F.coalesce("root", "set_id").alias("root")))
    groups = placed.groupBy("node", "root").agg(F.sum("n_shingles").alias("own"))
    main = groups.groupBy("node").agg(F.max(F.struct("own", "root")).alias("main"))
    rest = placed.join(main, "node").withColumn("others", F.col("weight") - F.col("main.own")).where("others > 0")
    return stored(rest.select("node", "set_id", "n_shingles", "weight", "others", (F.col("root") != F.col("main.root")).alias("apart")))


def spanning_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets of at least this similarity that connect all that are connected, by comparing all that is not yet reached."""
    sizes = np.array([len(s) for s in sets])
    _, values = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    own = [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    mark = np.zeros(len(values) + 1, bool)
    rest = np.arange(len(sets))
    flat, starts = values, ends[:-1]
    reached: list[int] = []
    while len(rest):
        if reached:
            at = reached.pop()
        else:
            at, rest = int(rest[0]), rest[1:]
            starts = starts[1:]
            if not len(rest):
                return
        mark[own[at]] = True
        common = np.add.reduceat(mark[flat], starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
        mark[own[at]] = False
        linked = 100 * common >= percent * (sizes[rest] + sizes[at] - common)
        if linked.any():
            for other in rest[linked].tolist():
                yield at, other
                reached.append(other)
            rest = rest[~linked]
            if len(rest):
                flat = np.concatenate([own[k] for k in rest])
                starts = np.cumsum(sizes[rest]) - sizes[rest]


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links inside each node; the rows of a node come one after another."""
    node, ids, sets = None, [], []

    def links() -> pa.RecordBatch:
        pairs = [(ids[a], ids[b]) for a, b in spanning_links(sets, percent)] if len(ids) > 1 else []
        return pa.record_batch([pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.int64())], ["a", "b"])

    for batch in batches:
        keys, members, shingles = batch.column("node").to_pylist(), batch.column("set_id").to_pylist(), batch.column("shingles")
        values, ends = shingles.values.to_numpy(), shingles.offsets.to_numpy()
        for k, key in enumerate(keys):
            if key != node:
                if len(ids) > 1:
                    yield links()
                node, ids, sets = key, [], []
            ids.append(members[k])
            sets.append(values[ends[k] : ends[k + 1]])
    if len(ids) > 1:
        yield links()


def _all_links(texts: DataFrame, sets: DataFrame, percent: int, weight: int, depth: int) -> DataFrame:
    """Links that connect all sets which chains of similar sets connect."""

    def compared(nodes: DataFrame) -> DataFrame:
        members = nodes.join(_read_again(texts, sets, nodes, _whole_sets, "shingles"), "set_id").select("node", "set_id", "shingles")
        return stored(members.repartition("node").sortWithinPartitions("node").mapInArrow(partial(_linked, percent=percent), "a long, b long"))

    front, links = sets.select("set_id", "n_shingles", F.explode("nodes").alias("node")), None
    while True:
        nodes = stored(_weighed(front, weight))
        large = nodes.where("large")
        found = compared(nodes.where("not large").select("node", "set_id").union(_dealt(large, F.col("set_id") == F.col("leader"), weight)))
        links = found if links is None else links.union(found)
        if large.isEmpty():
            return links
        rest = _main_groups(large, links)
        few = rest.where(F.col("others") <= weight)
        if not few.isEmpty():
            links = links.union(compared(_dealt(few, F.col("apart"), weight)))
        many = rest.where(F.col("others") > weight).select("set_id", "n_shingles").distinct()
        if many.isEmpty():
            return links
        depth += DEEPER
        anew = _read_again(texts, sets, many, partial(_sorted_anew, depth=depth, trees=trees_needed(depth, percent)), "nodes")
        front = stored(many.join(anew, "set_id").select("set_id", "n_shingles", F.explode("nodes").alias("node")))


def near_duplicate_groups(docs: DataFrame, percent: int = 85, weight: int = NODE_WEIGHT, depth: int = ROOT) -> DataFrame:
    """Groups of documents that links of at least ``percent`` % similarity connect.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets) and
    ``component_id``, the smallest ``doc_id`` of the group. Texts without words, or null, are linked with nothing.
    """
    texts = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = stored(texts.mapInArrow(partial(_described, depth=depth, trees=trees_needed(depth, percent)), f"doc_id {kind}, n_shingles long, set_id long, nodes array<long>"))
    sets = described.where("n_shingles > 0").groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "nodes")).alias("first")).select("set_id", "first.*")
    links = _all_links(texts, sets, percent, weight, depth)

    roots = stored(connected_components(links))
    smallest = roots.join(sets.select(F.col("set_id").alias("node"), "doc_id"), "node").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    grouped = roots.join(smallest, "root").select(F.col("node").alias("set_id"), "component_id")
    alone = sets.select("set_id", F.col("doc_id").alias("own_id"))
    found = described.drop("nodes").join(alone, "set_id", "left").join(grouped, "set_id", "left")
    return found.select("doc_id", "n_shingles", "set_id", F.coalesce("component_id", "own_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of ``docs`` without those that have a near duplicate of a smaller ``doc_id``; rows of the same id share their fate."""
    copies = near_duplicate_groups(docs, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")
