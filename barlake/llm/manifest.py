"""A Merkle manifest of a dataset: one hash for all of it, and a proof for every row.

The rows of each group are the leaves of a tree, and the groups' roots those of a last tree. In each tree
runs of ``FANOUT`` nodes become one parent: conditional aggregates put a parent's children in slot columns, which
side by side give its hash, and without a child's own column give that child's siblings. Whoever holds a row and
its siblings up to the root can tell whether the row is the one that the manifest was made of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.places import placed
from barlake.llm.shared import stored

FANOUT = 16
_PATH = "array<struct<left: string, right: string>>"


def record_hash(*values: Column) -> Column:
    """Hash of a record. Each value counts with its length in bytes, so values can't flow into each other; null differs from empty."""
    text = lambda v: v.cast("string")
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text(v)).cast("string"), F.lit(":"), text(v)), F.lit("-")) for v in values]), 256)


def _parents(nodes: DataFrame, carried: list[str]) -> DataFrame:
    """The level above ``nodes`` of all trees, each parent with its children in slots."""
    child = F.struct("hash", *carried)
    slots = [F.max(F.when(F.col("rank") % FANOUT == k, child)).alias(f"slot_{k}") for k in range(FANOUT)]
    up = nodes.groupBy("tree", F.floor(F.col("rank") / FANOUT).alias("rank")).agg(F.ceil(F.max("size") / FANOUT).alias("size"), *slots)
    return up.withColumn("hash", F.sha2(F.concat_ws("", *[F.col(f"slot_{k}.hash") for k in range(FANOUT)]), 256))


def _levels(leaves: DataFrame, carried: list[str]) -> list[DataFrame]:
    """Every level above the leaves. A tree ends at the level where it has one node."""
    levels, nodes, largest = [], leaves, leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        levels.append(stored(_parents(nodes.where("size > 1"), [] if levels else carried)))
        nodes, largest = levels[-1].select("tree", "rank", "size", "hash"), -(-largest // FANOUT)
    return levels


def _roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    roots = leaves.where("size = 1").select("tree", "hash")
    for level in levels:
        roots = roots.unionByName(level.where("size = 1").select("tree", "hash"))
    return roots


def _with_paths(leaves: DataFrame, levels: list[DataFrame], crowns: DataFrame, carried: list[str]) -> DataFrame:
    """The leaves with the siblings on their way up: those inside their tree, then the ``path`` that ``crowns`` has for its root."""
    paths = None
    for level in reversed(levels):
        tops = level.where("size = 1").select("tree", "rank").join(crowns.select("tree", "path"), "tree")
        paths = tops if paths is None else tops.unionByName(paths)
        slots = F.array_compact(F.array(*[f"slot_{k}" for k in range(FANOUT)]))
        opened = level.join(paths, ["tree", "rank"]).select("tree", "rank", "path", slots.alias("slots"), F.posexplode(slots).alias("slot", "child"))
        side = lambda start, length: F.array_join(F.transform(F.slice("slots", start, length), lambda s: s["hash"]), "")
        siblings = F.struct(side(F.lit(1), F.col("slot")).alias("left"), side(F.col("slot") + 2, F.lit(FANOUT)).alias("right"))
        paths = opened.select("tree", (F.col("rank") * FANOUT + F.col("slot")).alias("rank"), "child", F.concat(F.array(siblings), "path").alias("path"))
        if level is not levels[0]:
            paths = paths.drop("child")
    alone = leaves.where("size = 1").join(crowns.select("tree", "path"), "tree").select("tree", "hash", *carried, "path")
    if paths is None:
        return alone
    return alone.unionByName(paths.select("tree", "child.*", "path"))


def dataset_manifest(records: DataFrame) -> DataFrame:
    """``key``, ``group``, ``leaf``, the group's ``subroot``, the ``root`` of all, the ``path`` of siblings between them, and ``received``.

    ``records`` has ``group``, ``key`` and ``hash`` (:func:`record_hash`) of every row, and in ``received`` a hash to be checked or null;
    it is only passed on. Leaves stand by key within their group, nulls first, repeated keys by hash; groups stand by name, null first.
    A path has a ``left`` and a ``right`` for each level from the leaf up, the siblings' hashes side by side. Without rows the result is empty.
    """
    carried = ["key", "received"]
    leaves = placed(stored(records.select("group", *carried, "hash")), "group", ["key", "hash"])
    levels = _levels(leaves, carried)
    names = leaves.where("rank = 0").select("tree", "group")
    subroots = names.join(_roots(leaves, levels), "tree").select(F.lit(0).alias("all"), F.col("tree").alias("key"), "group", "hash")
    groups = placed(stored(subroots), "all", ["group"])
    upper = _levels(groups, ["key", "group"])
    top = _roots(groups, upper).select("tree", F.col("hash").alias("root"), F.array().cast(_PATH).alias("path"))
    crowns = _with_paths(groups, upper, top, ["key", "group"]).join(top.select("tree", "root"), "tree")
    crowns = stored(crowns.select(F.col("key").alias("tree"), "group", F.col("hash").alias("subroot"), "root", "path"))
    proven = _with_paths(leaves, levels, crowns, carried).withColumnRenamed("hash", "leaf")
    return proven.join(crowns.drop("path"), "tree").select("key", "group", "leaf", "subroot", "root", "path", "received")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's hash and its siblings lead to."""
    return F.aggregate(path, leaf, lambda h, level: F.sha2(F.concat(level["left"], h, level["right"]), 256))


def siblings_text(path: Column) -> Column:
    """The hashes of all siblings of a path, level by level and left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), "")
