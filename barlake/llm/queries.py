"""Whole jobs over the tables in one folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm import decontamination, toxicity
from barlake.llm.class_model import score_texts
from barlake.llm.mixing import mixed_sources, target_sizes, word_counts
from barlake.llm.near_duplicates import near_duplicate_groups
from barlake.llm.pages import extract_pages
from barlake.llm.pieces import Pieces, encode_texts
from barlake.llm.shared import stored


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat benchmark passages, and how much of each."""
    hits = decontamination.benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated")
    )


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the held-out third of the ids."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and the one document of each that stays."""
    groups = near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def token_ids(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Token ids of every document, by the model at ``model`` or the 32k one in the folder that TOKENIZER_DIR names."""
    pieces = Pieces.load(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_texts(_table(spark, tables_dir, "documents"), pieces)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is by a class-based model of the corpus without the held-out seventh of the ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = score_texts(_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of half as many words again as the corpus has, in which the sources weigh 3, 1 and 2 in turn and none counts more than twice."""
    sizes = stored(word_counts(_table(spark, tables_dir, "documents")))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weight = F.element_at(F.array(*map(F.lit, (3, 1, 2))), (place - 1) % 3 + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    return mixed_sources(sizes, target_sizes(sources, share=1.5, most=2)).drop("source")
