"""Toxicity: class-conditional Kneser-Ney models of how words are written.

Two models, one of toxic and one of ordinary texts, give every byte of a word its
probability after the four bytes before it. They back off to one shared model of
continuation counts, so spellings that training hardly met speak for neither side.
A toxic text is ordinary language with a toxic expression here and there, so its
likelihood is that of a mixture: each word comes from the toxic model with a small
probability, else from the ordinary one. A text's evidence is the log of this likelihood over
the ordinary one, per word. Both likelihoods of every word count, and an ordinary word speaks
against toxicity. A logistic curve, fitted on labelled rows that the counts left out, turns
the evidence into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm import words as W
from barlake.llm.samples import labelled_texts

ORDER = 5
DISCOUNT = 0.75
#: How many words of a toxic text are toxic expressions, at the least.
TOXIC_SHARE = 1 / 3000
SPACE = np.uint64(0x20)
#: Labelled rows that the model is fitted on, about, and every how many of them are kept for the curve.
FIT_ROWS = 20_000
CURVE_PART = 4


def word_grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``ORDER`` bytes of each word, set between spaces, packed into a number; and the word that each belongs to."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(starts)), sizes + 1)
    # Each word with ORDER - 1 spaces before it, so that no run reaches into the word before.
    spread = np.full(int(sizes.sum()) + (ORDER - 1) * (len(sizes) + 1), SPACE, np.uint64)
    letters = np.arange(int(sizes.sum()))
    word = np.repeat(np.arange(len(starts)), sizes)
    begins = np.cumsum(sizes) - sizes
    spread[letters + (ORDER - 1) * (word + 1)] = data[letters + (starts - begins)[word]]
    grams = spread[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        grams |= spread[ORDER - 1 - back : len(spread) - back] << np.uint64(8 * back)
    return grams[np.arange(len(owner)) + (ORDER - 2) * owner], owner


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, (keys[at] == wanted) if len(keys) else np.zeros(len(wanted), bool)


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    unique, inverse = np.unique(keys, return_inverse=True)
    return unique, *(np.bincount(inverse, v, len(unique)) for v in values)


class SpellingRatio(NamedTuple):
    """Log-likelihood ratios, toxic over ordinary: of each known run of bytes, and of any other byte after a known context."""

    grams: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    unseen: np.ndarray

    def of_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        grams, owner = word_grams(data, starts, ends)
        at, known = _lookup(self.grams, grams)
        ratio = np.zeros(len(grams))
        ratio[known] = self.ratios[at[known]]
        other = np.flatnonzero(~known)
        to, near = _lookup(self.contexts, grams[other] >> np.uint64(8))
        ratio[other[near]] = self.unseen[to[near]]
        return np.bincount(owner, ratio, len(starts))

    def per_word(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log-likelihood of each text as toxic over ordinary, per word; 0 without words. Each distinct word is looked up once."""
        data = W.LOWER[data]
        starts, ends = W.spans(data, bounds, W.ALPHANUMERIC)
        word_bounds = np.searchsorted(starts, bounds)
        _, first, inverse = np.unique(W.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        ratio = self.of_words(data, starts[first], ends[first])
        mixed = np.logaddexp(np.log1p(-TOXIC_SHARE), np.log(TOXIC_SHARE) + ratio)[inverse]
        total = np.concatenate([[0.0], np.cumsum(mixed)])[word_bounds]
        return np.diff(total) / np.maximum(np.diff(word_bounds), 1)


def spelling_ratio(grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> SpellingRatio:
    """Both interpolated Kneser-Ney models from the counts of every run of bytes in either class."""
    order = np.argsort(grams)
    grams, counts = grams[order], np.stack([toxic[order], ordinary[order]]).astype(float)

    # Shared lower orders: in how many different ways a shorter run continues to the left.
    shared = np.full(len(grams), 1 / 256)
    for size in range(1, ORDER):
        mask = np.uint64(2 ** (8 * size) - 1)
        longer = np.unique(grams & np.uint64(2 ** (8 * (size + 1)) - 1))
        runs, ways = _sums(longer & mask, np.ones(len(longer)))
        before, total, kinds = _sums(runs >> np.uint64(8), ways, np.ones(len(runs)))
        at, to = np.searchsorted(runs, grams & mask), np.searchsorted(before, (grams & mask) >> np.uint64(8))
        shared = (np.maximum(ways[at] - DISCOUNT, 0) + DISCOUNT * kinds[to] * shared) / total[to]

    contexts, *totals = _sums(grams >> np.uint64(8), *counts)
    _, *kinds = _sums(grams >> np.uint64(8), *(counts > 0).astype(float))
    to = np.searchsorted(contexts, grams >> np.uint64(8))
    seen, unseen = [], []
    for count, total, kind in zip(counts, totals, kinds, strict=True):
        # A context that a class never met leaves all its weight to the shared model.
        weight = np.where(total > 0, DISCOUNT * kind / np.maximum(total, 1), 1.0)
        seen.append(np.log(np.maximum(count - DISCOUNT, 0) / np.maximum(total[to], 1) + weight[to] * shared))
        unseen.append(np.log(weight))
    return SpellingRatio(grams, seen[0] - seen[1], contexts, unseen[0] - unseen[1])


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve by Newton's method, with a small penalty that keeps separable rows finite."""
    x = np.stack([evidence, np.ones(len(evidence))], 1)
    beta, penalty = np.zeros(2), np.diag([1e-3, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (toxic - p) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


class ToxicityModel(NamedTuple):
    """Spelling ratios and the curve from evidence to score."""

    ratio: SpellingRatio
    slope: float
    offset: float

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.ratio.per_word(data, bounds) + self.offset, -500, 500)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """A model of about ``rows`` texts that ``labels.toxic`` marks (1) or not (0). Without such rows every score is 0.5."""
    texts = labelled_texts(docs, labels, "toxic", rows)
    curve = texts["place"] % CURVE_PART == 0

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, bounds in W.text_blocks(batches):
            data = W.LOWER[data]
            starts, ends = W.spans(data, bounds, W.ALPHANUMERIC)
            grams, word = word_grams(data, starts, ends)
            toxic = (block.column("label").to_numpy() == 1)[np.searchsorted(bounds, starts, side="right") - 1][word]
            keys, marked, plain = _sums(grams, toxic, ~toxic)
            yield pa.record_batch([W.signed(keys), marked.astype(np.int64), plain.astype(np.int64)], ["gram", "toxic", "ordinary"])

    counts = texts.where(~curve).mapInArrow(counted, "gram long, toxic long, ordinary long").groupBy("gram").sum("toxic", "ordinary").toArrow()
    ratio = spelling_ratio(counts[0].to_numpy().view(np.uint64), counts[1].to_numpy(), counts[2].to_numpy())

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, bounds in W.text_blocks(batches):
            yield pa.record_batch([ratio.per_word(data, bounds), block.column("label")], ["evidence", "label"])

    seen = texts.where(curve).mapInArrow(weighed, "evidence double, label int").toArrow()
    return ToxicityModel(ratio, *fit_curve(seen["evidence"].to_numpy(), seen["label"].to_numpy() == 1))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` for each row of ``docs``; a text without words has the score of no evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in W.text_blocks(batches):
            yield pa.record_batch([rows.column("doc_id"), pa.array(shared.value.scores(data, bounds))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, unchanged. Null and empty texts carry no evidence; repeated rows share their fate."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return W.keep_texts(docs, lambda data, bounds: shared.value.scores(data, bounds) < limit)
