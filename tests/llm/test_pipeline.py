"""The corpus pipeline and each of its stages, on the small tables and on rows made up here."""

import pytest

import corpus_pipeline
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_keep_columns_and_only_drop_rows(spark, scale):
    folder = data_dir(scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "doc_id as _bad_id", "'x' as component_id", "true as kept").persist()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns, name
        assert 0 < left.count() <= docs.count() and left.exceptAll(docs).count() == 0
        assert stage(spark, docs.where("false"), folder).count() == 0


def test_pipeline_encodes_what_all_stages_keep(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    encoded = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id for r in encoded.select("doc_id").collect()) == sorted(r.doc_id for r in docs.select("doc_id").collect())
