"""Quality scores: gradient-boosted trees over statistics of each whole text.

The statistics (length, letter case, marks, repetition) are computed once for every document.  The
trees learn from at most ``sample_rows`` labelled documents, and then score all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.boosted_trees import fit_boosted_trees
from martlens.llm.buffers import text_slices
from martlens.llm.holdout import is_held_out, sample_order
from martlens.llm.shingles import word_hashes
from martlens.operators.lineage import reliable_checkpoint

SAMPLE_ROWS = 40_000
THRESHOLD = 0.7
MARKS = "!#$%&*|<>{}[]()_=/\\@~^+;:,.?-'\""
_KIND = np.zeros(256, np.int64)  # 0: other bytes
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[10], _KIND[32], _KIND[128:] = 1, 2, 3, 4, 5, 6
_KIND[[ord(c) for c in MARKS]] = np.arange(7, 7 + len(MARKS))
_KINDS = 7 + len(MARKS)


def text_statistics(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers per text; an empty text has zeros."""
    rows, size = len(offsets) - 1, np.diff(offsets)
    row_of = np.repeat(np.arange(rows), size)
    kinds = np.bincount(row_of * _KINDS + _KIND[raw], minlength=rows * _KINDS).reshape(rows, _KINDS)
    words, count = word_hashes(raw, offsets)
    of_word = np.repeat(np.arange(rows, dtype=np.uint64), count)
    per_word = np.maximum(count, 1)

    def distinct(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        keys = np.sort((of << np.uint64(40)) | (values >> np.uint64(24)))
        keep = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        return np.bincount((keys[keep] >> np.uint64(40)).astype(np.int64), minlength=rows)

    near = of_word[1:] == of_word[:-1]
    pairs = (words[1:] * np.uint64(31) + words[:-1])[near]
    same = (words[1:] == words[:-1]) & near
    repeated = np.bincount(of_word[1:][same].astype(np.int64), minlength=rows)
    columns = [
        np.log1p(count),
        size / per_word,
        distinct(words, of_word) / per_word,
        distinct(pairs, of_word[1:][near]) / per_word,
        repeated / per_word,
        kinds[:, 1] / np.maximum(kinds[:, 1] + kinds[:, 2], 1),
    ]
    return np.column_stack([*columns, kinds / np.maximum(size, 1)[:, None]])


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every document (a null text counts as empty)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc_id")
            for first, last, raw, offsets in text_slices(batch.column("text")):
                values = text_statistics(raw, offsets).astype(np.float32)
                starts = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(first, last - first), pa.ListArray.from_arrays(starts, values.ravel())], ["doc_id", "statistics"]
                )

    return documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, statistics array<float>")


def score_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.7 on).

    Learns from ``labels`` (doc_id, quality) of documents that are not held out, from about ``sample_rows``
    of them at most; null labels are ignored, and without both labels all scores are alike.
    """
    measured = reliable_checkpoint(document_statistics(documents))
    known = labels.select("doc_id", "quality").where(F.col("quality").isNotNull() & ~is_held_out(F.col("doc_id")))
    share = min(1.0, sample_rows / max(1, known.count()))
    sample = known.where(sample_order(F.col("doc_id")) < share).join(measured, "doc_id").select("quality", "statistics").toArrow()
    width = 6 + _KINDS
    x = sample.column("statistics").combine_chunks().flatten().to_numpy().reshape(-1, width).astype(np.float64)
    model = fit_boosted_trees(x, sample.column("quality").to_numpy().astype(np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(-1, width).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(values))], ["doc_id", "score"])

    scored = measured.mapInArrow(score, "doc_id long, score double")
    return scored.select(
        "doc_id",
        F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of all documents, learned from the labels table."""
    return score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
