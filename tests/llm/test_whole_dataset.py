"""Mixing, manifests and conversation repair against plain versions, on small rows made up here."""

import hashlib
import heapq
import itertools
import random

import pytest
from pyspark.sql import functions as F

from barlake.llm import manifest, mixing, turns

sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()


def test_targets_are_filled_up_to_the_cap(spark):
    rows = [("a", 100, 3), ("b", 1000, 1), ("c", 0, 2), ("d", 300, 3), (None, 50, 1)]
    sources = spark.createDataFrame(rows, "source string, source_size long, weight int")
    got = {r.source: r.target for r in mixing.target_sizes(sources, 1.5, 2).collect()}
    capped, total = set(), 1.5 * sum(r[1] for r in rows)
    while True:
        level = (total - sum(2 * s for n, s, _ in rows if n in capped)) / sum(w for n, _, w in rows if n not in capped)
        over = {n for n, s, w in rows if n not in capped and level * w > 2 * s}
        if not over:
            break
        capped |= over
    assert got == {n: pytest.approx(2 * s if n in capped else level * w) for n, s, w in rows}
    assert {r.target for r in mixing.target_sizes(sources, 2, 2).collect()} == {200, 2000, 0, 600, 100}


def test_settling_keeps_both_totals_and_every_chance():
    made = random.Random(5)
    sizes = [made.choice([3, 3, 10, 80, 400]) for _ in range(60)]
    taken = [0] * 60
    for _ in range(4000):
        chances = [0.3] * 60
        left = mixing.settle(sizes, chances, [made.random() for _ in sizes])
        assert len(left) <= 2 and all(c in (0, 1) for i, c in enumerate(chances) if i not in left)
        assert sum(chances) == pytest.approx(18) and sum(map(lambda s, c: s * c, sizes, chances)) == pytest.approx(0.3 * sum(sizes))
        taken = [t + c for t, c in zip(taken, chances)]
    assert all(abs(t / 4000 - 0.3) < 0.05 for t in taken)


def test_mix_meets_its_targets_with_whole_documents(spark):
    made = random.Random(1)
    text = lambda n: " \t".join(["w"] * n)
    docs = [(i, text(made.randint(1, 40)), "big" if i % 3 else "small", 1) for i in range(6000)]
    docs += [(7000, None, None, 1), (7001, "", "void", 1), (7002, "two words", None, 1), (7002, "two words", None, 1), (7003, text(5000), "big", 1)]
    sizes = mixing.word_counts(spark.createDataFrame(docs, "doc_id long, text string, source string, size int"))
    assert {r.doc_id: r.size for r in sizes.collect()} == {d[0]: len((d[1] or "").split()) for d in docs}
    weights = F.when(F.col("source") == "big", 1).otherwise(3)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weights)
    mix = mixing.mixed_sources(sizes, mixing.target_sizes(sources, 1.2, 2))
    rows = mix.collect()
    assert len(rows) == len(docs) and all(r.taken <= 2 * r.size and (r.size == 0 or r.taken % r.size == 0) for r in rows)
    for name in ("big", "small"):
        own = [r for r in rows if r.source == name]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=2e-3)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixed_sources(sizes.repartition(5), mixing.target_sizes(sources, 1.2, 2)).collect()))
    none = sizes.where("false")
    assert mixing.mixed_sources(none, mixing.target_sizes(sources.where("false"), 1.2, 2)).count() == 0


def plain_tree(hashes):
    """Root of the hashes, and for each of them the siblings on its way up."""
    paths, below = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        parents, merged = [], []
        for a in range(0, len(hashes), manifest.FANOUT):
            run = hashes[a : a + manifest.FANOUT]
            for k, leaf in ((k, i) for k in range(len(run)) for i in below[a + k]):
                paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append(sha256("".join(run)))
            merged.append(sum(below[a : a + manifest.FANOUT], []))
        hashes, below = parents, merged
    return hashes[0], paths


def test_manifest_equals_a_plain_tree(spark):
    rows = [(i, name, f"text {i}") for name, n in (("b", 300), (None, 17), ("é", 1), ("a", 16)) for i in range(n)] + [(3, "a", "text 3"), (None, "a", None)]
    docs = spark.createDataFrame(rows, "key long, group string, text string").repartition(7)
    hashed = docs.withColumn("hash", manifest.record_hash(F.col("key"), F.col("text"))).withColumn("received", F.when(F.col("key") == 5, sha256("other")))
    got = manifest.dataset_manifest(hashed).withColumn("folded", manifest.folded_root(F.coalesce("received", "leaf"), F.col("path"))).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for key, name, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(name, []).append((key, sha256(field(key) + field(text))))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: plain_tree([leaf for _, leaf in groups[n]]) for n in names}
    root, upper = plain_tree([trees[n][0] for n in names])
    want = [(n, key, leaf, trees[n][0], root, path + up) for n, up in zip(names, upper) for (key, leaf), path in zip(groups[n], trees[n][1])]
    assert sorted(map(str, want)) == sorted(str((r.group, r.key, r.leaf, r.subroot, r.root, [tuple(p) for p in r.path])) for r in got)
    assert all((r.folded == r.root) == (r.key != 5) for r in got)
    assert manifest.dataset_manifest(hashed.where("false")).count() == 0


def plain_repair(said):
    """Cheapest edits of (role, text) turns by searching all ways in order of cost and audit."""
    seen, faults = set(), []
    for turn in said:
        last = turn[1].rstrip(" \t\n\r\x0b\x0c")[-1:]
        faults.append("blank" if not last else "duplicate" if turn in seen else "fine" if last in ".!?" else "truncated")
        seen.add(turn)
    ways, done = [(0, "", 0, "", ())], set()
    while ways:
        cost, audit, i, state, out = heapq.heappop(ways)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(said) and state in ("", "a"):
            return faults, cost, audit, list(out)
        role = "assistant" if state == "u" else "user"
        heapq.heappush(ways, (cost + 5, audit + "I", i, role[0], (*out, (role, ""))))
        if i < len(said):
            (own, text), more = said[i], 5 * (faults[i] == "truncated")
            heapq.heappush(ways, (cost + 2, audit + "D", i + 1, state, out))
            if faults[i] in ("fine", "truncated"):
                heapq.heappush(ways, (cost + more + 1, audit + "R", i + 1, role[0], (*out, (role, text))))
                if own[:1] == role[0] or (own[:1] == "s" and not state):
                    heapq.heappush(ways, (cost + more, audit + "K", i + 1, own[:1], (*out, (own, text))))


@pytest.mark.parametrize("block_bits", [12, 2])
def test_repair_finds_the_cheapest_edits(spark, block_bits):
    made = random.Random(block_bits)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Yes.", "No!", "cut", " \n", "", "So? \t", "Why?"]
    said = {c: [(made.choice(roles[: made.choice([3, 5])]), made.choice(texts) + made.choice(["", f" {k}."])) for k in range(made.randint(1, 14))] for c in range(150)}
    rows = [(c, k, role, text, "clash") for c, turns_ in said.items() for k, (role, text) in enumerate(turns_)]
    rows += [(None, None, None, None, "clash"), (None, 4, "user", "Hi.", "clash")]
    reports, repaired = turns.repaired_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string").repartition(3), block_bits)
    digests = {r.conv_id: r.sha256 for r in turns.turn_digests(repaired).collect()}
    found = {r.conv_id: r for r in reports.collect()}
    said[None] = [("", ""), ("user", "Hi.")]
    assert found.keys() == said.keys()
    for conv, own in said.items():
        faults, cost, audit, out = plain_repair(own)
        r = found[conv]
        assert (r.audit, r.cost) == (audit, cost)
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(own))
        assert digests.get(conv, sha256("")) == sha256("\n".join(f"{a}:{b}" for a, b in out))


def test_repair_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    reports, repaired = turns.repaired_conversations(none)
    assert reports.count() == 0 and turns.turn_digests(repaired).count() == 0
