"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage is a function of ``(spark, docs, tables_dir)``. It gets all that the stage before
it kept, written as Parquet and read again, so a lost executor costs no earlier stage's work.

``docs`` needs ``doc_id`` and ``text``; all its columns, whatever their names, reach the last stage but one unchanged. Without
rows every stage gives none.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from barlake.llm import decontamination, near_duplicates, pieces, quality, toxicity


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, those with a null or empty text included. Repeated rows share their fate."""
    return quality.good_texts(docs, quality.fit_quality_rules(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents. Repeated rows share their fate."""
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that of the smallest id. Texts without words are no copies of each other."""
    return near_duplicates.one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more. Texts without words stay."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents, by the model in the folder that TOKENIZER_DIR names; a null text has none."""
    return pieces.encode_texts(docs, pieces.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", drop_toxic),
    ("near duplicates", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one makes."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{root}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
