"""Turn raw documents into packed training sequences, one stage after another.

Each stage gets the documents that the stage before kept, and its result is written before the next
one starts, so a failed run can be taken up at the last finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm import decontamination, jaccard_join, packing, quality, secret_scan
from martlens.llm.tokens import default_tokenizer_file
from martlens.operators.lineage import checkpoint_root, written_table


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``; only the short ids are held in memory."""
    return docs.join(kept.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = quality.score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _only(docs, scored.where("predicted = 1"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return _only(docs, jaccard_join.near_duplicate_groups(docs).where("component_id = doc_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _only(docs, found.where("n_hit = 0"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; documents without any stay as they are."""
    ledger = written_table(secret_scan.scan_versions(docs.select("doc_id", "text")))
    clean = secret_scan.redact(docs, secret_scan.findings_by_document(docs, ledger))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 1024."""
    return packing.pack_documents(docs, default_tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", remove_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table; returns the last stage's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
