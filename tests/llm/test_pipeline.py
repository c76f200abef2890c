"""The corpus pipeline's stages over a table with nulls and repeated rows, and over no documents."""

import corpus_pipeline
from conftest import data_dir
from martlens.operators.lineage import written_table


def test_stages_keep_the_columns_and_only_known_documents(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = written_table(stage(spark, docs, folder))
        assert kept.dtypes == docs.dtypes, name
        assert 0 < kept.count() <= docs.count(), name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0, name
        docs = kept
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_no_documents_pass_through_all_stages(spark):
    folder = data_dir("odd")
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, none, folder).count() == 0, name
