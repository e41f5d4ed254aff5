"""Bounded samples of labelled texts to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text``, ``label`` and a random but repeatable ``place`` of about ``rows`` labelled documents, or of all if there are fewer.

    Rows without an id or a label are left out; of several labels of one document the greatest holds.
    A document is picked by the hash of its id, so no task sorts or gathers all labels. The picked ids are
    few enough to be broadcast.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    share = min(1.0, rows / max(known.count(), 1))
    picked = known.where(place < int(share * (1 << 20))).groupBy("doc_id").agg(F.max("label").alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label", place.alias("place"))
