"""Scores of texts by a class-based n-gram model.

Exchange clustering gives each word a class. The most frequent words, and the endings of all others, move
one by one to the class that makes the corpus's class pairs most likely, until few of them move. Every
further word that is frequent enough then leaves its ending for the class that suits it best, by the classes
that it stands between in the whole corpus; Spark gathers these counts, so as many words take part as
the corpus has. What remains is classed by ending. A text's probability is then the product of class
transitions, of words given their classes, and for the words behind an ending of their own
discounted counts; what the discount leaves is the probability of an unknown word.

Counts cover the whole training corpus and stay distributed. Only the most frequent words,
a fixed number, are known to every task; the counts of all others meet their texts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm import words as W
from barlake.llm.shared import settled

CLASSES = 48
#: Words and endings among which the classes are found, and words whose counts and classes every task knows.
OWN_WORDS = 1000
ENDINGS = 1000
KNOWN_WORDS = 1 << 19
#: Tokens that a word or ending must have for a class of its own choice; rarer ones together show how often new ones come.
LEAST_COUNT = 10
DISCOUNT = 0.75
ROUNDS = 8
END_WORD = np.uint64(0)


def _texts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and last three bytes of every token, with one end after each text, and each text's bounds among them."""
    data = W.LOWER[data]
    starts, ends = W.spans(data, bounds, W.SPACED)
    ending = np.zeros(len(starts), np.int32)
    for back in range(1, 4):
        at = ends - back
        ending = ending * 256 + np.where(at >= starts, data[np.maximum(at, 0)] if len(data) else 0, 0)
    word_bounds = np.searchsorted(starts, bounds)
    stops = word_bounds[1:]
    return np.insert(W.span_hashes(data, starts, ends), stops, END_WORD), np.insert(ending, stops, 0), word_bounds + np.arange(len(bounds))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """The class of each item that makes the counted pairs of neighbours (item by item) most likely."""
    items = len(pairs)
    of = np.argsort(np.argsort(-pairs.sum(1), kind="stable"), kind="stable") % classes
    member = np.zeros((items, classes))
    member[np.arange(items), of] = 1
    after, before = pairs @ member, pairs.T @ member  # each item's neighbours by class
    joint = member.T @ after
    gain = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(rounds):
        moved = 0
        for w in np.argsort(-pairs.sum(1), kind="stable"):
            old, own = of[w], pairs[w, w]
            right, left = after[w].copy(), before[w].copy()
            right[old] -= own
            left[old] -= own
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= own
            change = (gain(joint + right) - gain(joint)).sum(1) + (gain(joint.T + left) - gain(joint.T)).sum(1)
            same = np.diag(joint)
            change += gain(same + right + left + own) - gain(same + right) - gain(same + left) + gain(same)
            for total, more in ((joint.sum(1), right.sum() + own), (joint.sum(0), left.sum() + own)):
                change -= gain(total + more) - gain(total)
            new = int(np.argmax(change))
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += own
            if new != old:
                of[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
                moved += 1
        if moved < items / 100:
            break
    return of


class Vocabulary(NamedTuple):
    """Frequent words with their counts and items; endings with theirs. The last item stands for all other endings."""

    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray  # item of a word, or -1 where its ending counts
    endings: np.ndarray
    behind: np.ndarray  # tokens and distinct words behind each ending and, last, behind the others
    tokens: int
    distinct: int

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token its item, its ending's number, and its count; a count of 0 means that the word is not among the frequent."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        to = np.minimum(np.searchsorted(self.endings, endings), max(len(self.endings) - 1, 0))
        number = np.where(self.endings[to] == endings, to, len(self.endings)) if len(self.endings) else np.zeros(len(hashes), np.int64)
        own = np.where(known, self.own[at], -1)
        return np.where(own >= 0, own, int(self.own.max()) + 1 + number), number, np.where(known, self.counts[at], 0)


class _Counts(NamedTuple):
    """What the driver knows of the word counts: the most frequent words, and the endings with their tokens and distinct words."""

    words: np.ndarray
    endings_of: np.ndarray
    n: np.ndarray
    endings: np.ndarray
    behind: np.ndarray
    tokens: int
    distinct: int


def _gathered(counts: DataFrame) -> _Counts:
    total = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).first()
    # A histogram over powers of counts finds the least count of frequent words, without sorting all words.
    step = F.floor(F.log2("n") * 8)
    steps = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    within = np.cumsum([r["count"] for r in steps]) <= KNOWN_WORDS
    least = steps[int(within.sum()) - 1].step if within.any() else 1 << 10
    top = counts.where((step >= least) | (F.col("word") == int(END_WORD))).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    found = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).where(F.col("n") >= LEAST_COUNT).orderBy(F.desc("n"), "ending").limit(ENDINGS).toArrow()
    order = np.argsort(found["ending"].to_numpy())
    behind = np.zeros((len(order) + 1, 2))
    behind[:-1] = np.stack([found["n"].to_numpy()[order], found["kinds"].to_numpy()[order]], 1)
    behind[-1] = (total.tokens or 0) - behind[:-1, 0].sum(), total.distinct - behind[:-1, 1].sum()
    return _Counts(
        top["word"].to_numpy().view(np.uint64), top["ending"].to_numpy(), top["n"].to_numpy(), found["ending"].to_numpy()[order], behind, int(total.tokens or 0), int(total.distinct)
    )


def _vocabulary(known: _Counts, own_words: int) -> Vocabulary:
    """The frequent words, of which the first ``own_words`` are items of their own and the others count to their endings."""
    words, n, kept = known.words, known.n, known.endings
    own = np.where((np.arange(len(words)) < own_words) & (n >= LEAST_COUNT) | (words == END_WORD), 0, -1)
    own[own == 0] = np.arange((own == 0).sum())
    at, behind = known.endings_of[own >= 0], known.behind.copy()
    to = np.searchsorted(kept, at)
    to = np.where(kept[np.minimum(to, len(kept) - 1)] == at, to, len(kept)) if len(kept) else to
    np.subtract.at(behind, to, np.stack([n[own >= 0], np.ones((own >= 0).sum())], 1))
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], own[order], kept, behind, known.tokens, known.distinct)


class ClassModel(NamedTuple):
    """Natural logs of class transitions and of items given their classes."""

    vocabulary: Vocabulary
    of: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


def fit_class_model(docs: DataFrame, training: Column) -> tuple[ClassModel | None, DataFrame]:
    """The model of the rows that ``training`` marks, and the counts of all their words. Without such rows there is no model."""
    texts = docs.where(training).select("text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, bounds in W.text_blocks(batches):
            hashes, endings, _ = _texts(data, bounds)
            words, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.record_batch([W.signed(words), endings[first], n], ["word", "ending", "n"])

    counts = settled(texts.mapInArrow(counted, "word long, ending int, n long").groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))
    known = _gathered(counts)
    if not known.tokens:
        return None, counts
    core = _vocabulary(known, OWN_WORDS)
    items = int(core.own.max()) + 1 + len(core.behind)
    pairs = _pair_counts(texts, core, np.arange(items))
    of = exchange_classes(pairs)
    member = np.eye(CLASSES)[of]
    class_counts = pairs.sum(0) @ member

    # All frequent words become items. Those that were not clustered yet start in the class of their ending.
    full = _vocabulary(known, len(known.words))
    own, first = full.own >= 0, int(core.own.max()) + 1
    _, number, _ = core.look_up(known.words, known.endings_of)
    place = np.searchsorted(full.words, known.words)
    start = np.where(core.own[place] >= 0, of[np.maximum(core.own[place], 0)], of[first + number])
    of_all = np.concatenate([np.zeros(int(own.sum()), int), of[first:]])
    of_all[full.own[place][own[place]]] = start[own[place]]
    free = np.zeros(len(of_all), bool)
    free[full.own[own & (core.own < 0)]] = True
    if free.any():
        chosen = _chosen_classes(texts, full, of_all, free, np.log(_transitions(member.T @ pairs @ member, class_counts)), np.log(np.maximum(class_counts, 1)))
        of_all[chosen["item"].to_numpy()] = chosen["class"].to_numpy()

    item_counts = np.zeros(len(of_all))
    item_counts[full.own[own]] = full.counts[own]
    item_counts[int(own.sum()) :] = full.behind[:, 0]
    item_counts = np.maximum(item_counts, 0) + 1e-3
    class_counts = np.bincount(of_all, item_counts, CLASSES)
    transition = _transitions(_pair_counts(texts, full, of_all), class_counts)
    return ClassModel(full, of_all, np.log(transition), np.log(item_counts / class_counts[of_all])), counts


def _neighbours(vocabulary: Vocabulary, of: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token its item, its class, and the class before it. The end of a text is also what stands before the first word of each."""
    hashes, endings, ends = _texts(data, bounds)
    item, _, _ = vocabulary.look_up(hashes, endings)
    before = np.roll(of[item], 1)
    before[ends[:-1]] = of[item[ends[1:] - 1]]
    return item, of[item], before


def _pair_counts(texts: DataFrame, vocabulary: Vocabulary, of: np.ndarray) -> np.ndarray:
    """How often a token of one class follows one of another."""
    size = max(int(of.max()) + 1, CLASSES)
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, of))

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for _, data, bounds in W.text_blocks(batches):
            _, now, before = _neighbours(*shared.value, data, bounds)
            np.add.at(pairs, before * size + now, 1)
        at = np.flatnonzero(pairs)
        for low in range(0, len(at), 1 << 16):
            yield pa.record_batch([at[low : low + (1 << 16)], pairs[at[low : low + (1 << 16)]]], ["pair", "n"])

    found = texts.mapInArrow(paired, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(size, size)


def _transitions(joint: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Probability of each class after each other; the more classes follow one, the likelier is a new one."""
    prior = np.maximum(class_counts, 1e-3) / np.maximum(class_counts, 1e-3).sum()
    kinds = np.maximum((joint > 0).sum(1, keepdims=True), 1)
    return (joint + prior * kinds) / (joint.sum(1, keepdims=True) + kinds)


def _chosen_classes(texts: DataFrame, vocabulary: Vocabulary, of: np.ndarray, free: np.ndarray, transition: np.ndarray, size: np.ndarray) -> pa.Table:
    """``item`` and ``class``: the class that each ``free`` item is likeliest in, by the classes before and after all its tokens."""
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, of, free))

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, of, free = shared.value
        for _, data, bounds in W.text_blocks(batches):
            item, now, before = _neighbours(vocabulary, of, data, bounds)
            at = np.flatnonzero(free[item])  # never an end, so a token follows each
            sides = np.concatenate([item[at] * 2 * CLASSES + before[at], item[at] * 2 * CLASSES + CLASSES + now[at + 1]])
            keys, n = np.unique(sides, return_counts=True)
            yield pa.record_batch([keys // (2 * CLASSES), keys % (2 * CLASSES), n], ["item", "side", "n"])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("met")
            flat = lists.flatten()
            seen = np.zeros((batch.num_rows, 2 * CLASSES))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            seen[owner, flat.field("side").to_numpy()] = flat.field("n").to_numpy()
            before, after = seen[:, :CLASSES], seen[:, CLASSES:]
            likely = before @ transition + after @ transition.T - before.sum(1, keepdims=True) * size
            yield pa.record_batch([batch.column("item"), likely.argmax(1)], ["item", "class"])

    sides = texts.mapInArrow(met, "item long, side long, n long").groupBy("item", "side").agg(F.sum("n").alias("n"))
    return sides.groupBy("item").agg(F.collect_list(F.struct("side", "n")).alias("met")).mapInArrow(best, "item long, class long").toArrow()


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text by a model of the rows that ``training`` marks.

    Returns a row for each row of ``docs``: ``doc_id``, ``training``, ``n_tokens`` (its words and an end), ``n_known``,
    ``train_tokens``, ``base_score`` (single words with one added to each count) and ``score``. A null text is only an end.
    Without training rows nothing is known and both scores are 0.
    """
    model, counts = fit_class_model(docs, training)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows, data, bounds in W.text_blocks(batches):
            hashes, endings, ends = _texts(data, bounds)
            texts = len(bounds) - 1
            if model is None:
                known, base, score, rare = np.zeros(texts, np.int64), np.zeros(texts), np.zeros(texts), np.zeros(0, np.int64)
                slots, left = np.zeros(0), np.zeros(texts + 1, np.int32)
            else:
                v = model.vocabulary
                item, number, count = v.look_up(hashes, endings)
                before = np.roll(item, 1)
                before[ends[:-1]] = item[ends[1:] - 1]
                log = model.transition[model.of[before], model.of[item]] + model.emission[item]
                behind = item > int(v.own.max())
                # Words behind an ending: their own discounted count, or for unknown ones what the discounts left.
                size = np.maximum(v.behind[number], 1)
                log -= np.where(behind, np.log(size[:, 0]), 0)
                log += np.where(behind & (count > 0), np.log(np.maximum(count - DISCOUNT, DISCOUNT / 4)), 0)
                total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[ends])
                known, score = total(count > 0), total(log) / np.log(10)
                base = total(np.log10(count + 1.0)) - np.diff(ends) * np.log10(v.tokens + v.distinct + 1)
                at = np.flatnonzero(count == 0)
                rare, slots = W.signed(hashes[at]), np.log10(DISCOUNT * size[at, 1])
                left = np.searchsorted(at, ends).astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(left), pa.StructArray.from_arrays([pa.array(rare, pa.int64()), pa.array(slots, pa.float32())], ["word", "unknown"]))
            yield pa.record_batch([rows.column("doc_id"), rows.column("training"), np.diff(ends), known, base, score, rare], ["doc_id", "training", "n_tokens", "known", "base", "log", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, training boolean, n_tokens long, known long, base double, log double, rare array<struct<word: long, unknown: float>>"
    # Row numbers hold once the rows are settled.
    rows = settled(docs.select("doc_id", "text", training.alias("training")).mapInArrow(scored, schema).withColumn("row", F.monotonically_increasing_id()))
    rare = rows.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(counts.select("word", "n"), "word", "left")
    found = F.col("n").isNotNull()
    rest = rare.groupBy("row").agg(
        F.count("n").alias("more_known"),
        F.sum(F.when(found, F.log10(F.col("n") + 1)).otherwise(0.0)).alias("more_base"),
        F.sum(F.when(found, F.log10(F.greatest(F.col("n") - DISCOUNT, F.lit(DISCOUNT / 4)))).otherwise(F.col("unknown"))).alias("more_log"),
    )
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return rows.drop("rare").join(rest, "row", "left").select(
        "doc_id", "training", "n_tokens", plus("known", "more_known").alias("n_known"), F.lit(model.vocabulary.tokens if model else 0).cast("long").alias("train_tokens"),
        plus("base", "more_base").alias("base_score"), plus("log", "more_log").alias("score"),
    )
