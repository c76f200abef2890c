"""Language of each whole text: first its family, then the language within the family.

Texts become counts of hashed three-byte groups.  At both levels a linear support vector machine
separates every pair of candidates, and the candidate with most pairwise wins is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.buffers import text_slices
from martlens.llm.holdout import is_held_out, sample_order

DIMENSIONS = 4096
# Documents per language to learn from, about.
SAMPLE_ROWS = 600
# Language codes by family; other codes form a family of their own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu se",
    "indic": "as bn gu hi mr ne pa sa si ur",
    "turkic": "az kk ky tr tt ug uz",
    "semitic": "am ar he mt",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
_BYTE = np.full(256, 32, np.uint32)  # everything but letters separates words
_BYTE[97:123] = _BYTE[65:91] = np.arange(97, 123)
_BYTE[128:] = np.arange(128, 256)
UNKNOWN = "und"


def group_counts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Unit-length vector of three-byte group counts for every text, with a constant last column."""
    rows, size = len(offsets) - 1, np.diff(offsets)
    byte = _BYTE[raw]
    out = np.zeros((rows, DIMENSIONS + 1), np.float32)
    if len(raw) > 2:
        code = (byte[:-2] * np.uint32(65536) + byte[1:-1] * np.uint32(256) + byte[2:]) * np.uint32(2654435761)
        row_of = np.repeat(np.arange(rows), size)
        inside = (row_of[2:] == row_of[:-2]) & (byte[1:-1] != 32)
        cell = row_of[2:] * DIMENSIONS + (code >> np.uint32(20)).astype(np.int64)
        out[:, :DIMENSIONS] = np.sqrt(np.bincount(cell[inside], minlength=rows * DIMENSIONS)).reshape(rows, -1)
    out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
    out[:, -1] = 1
    return out


def fit_separator(x: np.ndarray, y: np.ndarray, cost: float = 4.0, passes: int = 12) -> np.ndarray:
    """Linear support vector machine (squared hinge loss) by dual coordinate descent; ``y`` is -1 or 1."""
    w, alpha = np.zeros(x.shape[1], np.float64), np.zeros(len(x))
    square = (x.astype(np.float64) ** 2).sum(1) + 0.5 / cost
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            slope = y[i] * (x[i] @ w) - 1 + alpha[i] * 0.5 / cost
            new = max(0.0, alpha[i] - slope / square[i])
            w += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return w


class PairwiseChoice:
    """One separator for every pair of names."""

    def __init__(self, x: np.ndarray, names: np.ndarray):
        self.names = sorted(set(names))
        self.pairs = list(combinations(range(len(self.names)), 2))
        weights = []
        for a, b in self.pairs:
            own = np.isin(names, [self.names[a], self.names[b]])
            weights.append(fit_separator(x[own], np.where(names[own] == self.names[a], 1.0, -1.0)))
        self.weights = np.array(weights, np.float32).reshape(-1, x.shape[1])

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the name with most wins for each row, and its mean certainty (0 to 1)."""
        sure = 1 / (1 + np.exp(-6.0 * (x @ self.weights.T)))
        votes, certainty = np.zeros((len(x), len(self.names))), np.zeros((len(x), len(self.names)))
        for k, (a, b) in enumerate(self.pairs):
            for name, part in ((a, sure[:, k]), (b, 1 - sure[:, k])):
                votes[:, name] += part >= 0.5
                certainty[:, name] += part / (len(self.names) - 1)
        if not self.pairs:
            return np.zeros(len(x), int), np.ones(len(x))
        best = (votes + certainty / 2).argmax(1)
        return best, certainty[np.arange(len(x)), best]


class LanguageModel:
    """Family first, then the language within it."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        families = np.array([_FAMILY.get(code.lower()[:2], f"other {code}") for code in languages], object)
        self.family = PairwiseChoice(x, families)
        self.within = [PairwiseChoice(x[families == f], languages[families == f]) for f in self.family.names]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.family.choose(x)
        language = np.empty(len(x), object)
        for k, choice in enumerate(self.within):
            own = np.flatnonzero(family == k)
            if len(own):
                best, sure = choice.choose(x[own])
                language[own] = np.array(choice.names, object)[best]
                score[own] *= sure
        return language, score


def learn_languages(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Learn from about ``sample_rows`` documents of each language (doc_id, text, lang) that are not held out."""
    known = documents.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out(F.col("doc_id"))
    )
    # The shares, one for each language, reach the scan as a single value, so no text is shuffled.
    share = F.struct("lang", F.lit(float(sample_rows)) / F.col("count"))
    shares = known.groupBy("lang").count().agg(F.map_from_entries(F.collect_list(share))).scalar()
    sample = known.where(sample_order(F.col("doc_id")) < shares[F.col("lang")])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, raw, offsets in text_slices(batch.column("text")):
                rows = [x.tobytes() for x in group_counts(raw, offsets)]
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(first, last - first), pa.array(rows, pa.binary())], ["lang", "x"])

    found = sample.select("lang", "text").mapInArrow(measure, "lang string, x binary").toArrow()
    if not len(found):
        return None
    x = np.frombuffer(b"".join(found.column("x").to_pylist()), np.float32).reshape(len(found), -1)
    return LanguageModel(x, np.array(found.column("lang").to_pylist(), object))


def predict_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document.

    A null text, a text without any letter, or any text when nothing was learned, is ``und`` with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, raw, offsets in text_slices(batch.column("text")):
                part = [batch.column(name).slice(first, last - first) for name in ("doc_id", "lettered")]
                language, score = np.full(last - first, UNKNOWN, object), np.zeros(last - first)
                own = np.flatnonzero(part[1].to_numpy(zero_copy_only=False))
                if model and len(own):
                    language[own], score[own] = model.predict(group_counts(raw, offsets)[own])
                yield pa.RecordBatch.from_arrays([part[0], pa.array(language, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    found = documents.select("doc_id", "text", lettered).mapInArrow(predict, "doc_id long, lang_pred string, score double")
    return found.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of all documents, learned from those that carry one."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return predict_languages(documents, learn_languages(documents))
