"""Find secrets in texts, scanning each distinct text once for each version of the rules.

A text is addressed by its SHA-256 hash (its *blob*).  The ledger remembers which blobs were scanned
under which version of the rules, with what was found.  A run reads only blobs that the ledger lacks,
and joins the findings back to every document, path or revision that holds the text.

All steps are DataFrame functions.  Positions count characters (code points); ends are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlens.llm.words import marked_pieces
from martlens.operators.lineage import written_table


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates from left to right; one counts if it matches ``keep`` as a whole.

    ``hints`` are lower-case strings of which every match contains one; without them all texts are searched.
    """

    kind: str
    pattern: str
    keep: str
    hints: tuple[str, ...] = ()


ASSIGNED = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
RULES = (
    Rule("assign", ASSIGNED, r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12,}$""", ("password", "passwd", "secret", "token", "apikey", "api_key")),
    Rule("access", r"AKIA[A-Z0-9]+", r"^.{18,}$", ("akia",)),
    Rule("hex", r"[0-9a-f]{16,}", r"^.{16,}$"),
    Rule("forge", r"gh[pousr]_[A-Za-z0-9]{36,}", r"^.+$", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}", r"^.+$", ("xox",)),
    Rule("cloud", r"AIza[A-Za-z0-9_-]{35}", r"^.+$", ("aiza",)),
    Rule("payment", r"[sr]k_live_[A-Za-z0-9]{16,}", r"^.+$", ("k_live_",)),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", r"^.+$", ("eyj",)),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", r"(?s)^.+$", ("private key-----",)),
    # A match takes in the whole run before the colon, so that no run is searched again from each of its letters.
    Rule("login_url", r"(?<![a-z0-9+.-])[a-z0-9+.-]++://[^\s/:@]+:[^\s/:@]+@[^\s/]+", r"^.+$", ("://",)),
)
BASE_KINDS = ("assign", "access", "hex")
RULES_VERSION = "3"
LEDGER = "blob string, rules_version string, spans array<struct<start:int,rank:int,stop:int>>"


def blob_of(text: Column) -> Column:
    """Content address of a text; a null text is empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _sized_pieces(text: Column, rank: int, rule: Rule) -> Column:
    """Length of every stretch of ``text`` between and inside the rule's matches, in order."""

    def describe(piece: Column, at: Column) -> Column:
        hit = (at % 2 == 1) & F.rlike(piece, F.lit(rule.keep))
        return F.struct(F.lit(rank).alias("rank"), at.alias("at"), F.length(piece).alias("size"), hit.alias("hit"))

    return F.transform(marked_pieces(text, rule.pattern), describe)


def scan_texts(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob`` and its sorted ``spans`` (start, rank of the rule, stop) for rows of blob and text, one per blob."""
    low = texts.withColumn("_low", F.lower("text"))
    pieces = []
    for rank, rule in enumerate(rules):
        if rule.hints:
            likely = F.lit(False)
            for hint in rule.hints:
                likely = likely | F.contains("_low", F.lit(hint))
        else:
            likely = F.rlike("text", F.lit(rule.pattern))
        cut = _sized_pieces(F.col("text"), rank, rule)
        pieces.append(F.when(likely, cut).otherwise(F.array().cast("array<struct<rank:int,at:int,size:int,hit:boolean>>")))
    parts = low.select("blob", F.flatten(F.array(*pieces)).alias("parts"))
    rows = parts.select("blob", F.explode_outer("parts").alias("p")).select("blob", "p.*")
    before = W.partitionBy("blob", "rank").orderBy("at").rowsBetween(W.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)).cast("int"))
    span = F.when(F.col("hit"), F.struct("start", "rank", (F.col("start") + F.col("size")).alias("stop")))
    return placed.groupBy("blob").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, rules_version: str = RULES_VERSION) -> DataFrame:
    """Scan the texts of ``versions`` (a unique key in its first column, and text) that ``ledger`` lacks.

    Returns the ledger's new rows (blob, rules_version, spans); store them with the old ones for the next run.
    No rows, or none that are new, give an empty result.
    """
    key = versions.columns[0]
    addressed = versions.select(key, blob_of(F.col("text")).alias("blob"))
    unseen = addressed.groupBy("blob").agg(F.min(key).alias(key))
    if ledger is not None:
        unseen = unseen.join(ledger.where(F.col("rules_version") == rules_version), "blob", "left_anti")
    fresh = versions.select(key, F.coalesce("text", F.lit("")).alias("text")).join(unseen.hint("shuffle_hash"), key)
    return scan_texts(fresh.select("blob", "text"), rules).select("blob", F.lit(rules_version).alias("rules_version"), "spans")


def findings_by_document(documents: DataFrame, ledger: DataFrame, rules_version: str = RULES_VERSION) -> DataFrame:
    """``doc_id`` and ``spans`` of every document, from the ledger's rows for its text."""
    known = ledger.where(F.col("rules_version") == rules_version).select("blob", "spans")
    addressed = documents.select("doc_id", blob_of(F.col("text")).alias("blob"))
    return addressed.join(known, "blob", "left").select("doc_id", F.coalesce("spans", F.array().cast("array<struct<start:int,rank:int,stop:int>>")).alias("spans"))


def redact(documents: DataFrame, findings: DataFrame, mark: str = "[removed]") -> DataFrame:
    """``documents`` with every found span replaced by ``mark``; texts without findings stay as they are."""
    found = "_" + max(documents.columns, key=len)  # longer than any name of the documents' own columns
    cut = findings.where(F.size("spans") > 0).select("doc_id", F.col("spans").alias(found))

    def step(seen: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), seen["stop"] + 1, F.greatest(span["start"] - seen["stop"], F.lit(0)))
        new = span["start"] >= seen["stop"]
        kept = F.when(new, F.concat(seen["kept"], F.array(gap))).otherwise(seen["kept"])
        return F.struct(F.greatest(seen["stop"], span["stop"]).alias("stop"), kept.alias("kept"))

    def finish(seen: Column) -> Column:
        rest = F.substring(F.col("text"), seen["stop"] + 1, F.length("text"))
        return F.array_join(F.concat(seen["kept"], F.array(rest)), mark)

    start = F.struct(F.lit(0).alias("stop"), F.array().cast("array<string>").alias("kept"))
    clean = F.when(F.col(found).isNull(), F.col("text")).otherwise(F.aggregate(found, start, step, finish))
    return documents.join(cut, "doc_id", "left").withColumn("text", clean).drop(found)


def _listed(spans: Column, rules: tuple[Rule, ...]) -> Column:
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents, scanned with an empty ledger."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = findings_by_document(documents, written_table(scan_versions(documents)))

    def count(rank: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")

    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(BASE_KINDS)),
        F.sha2(_listed(base, RULES), 256).alias("base_sha256"),
        _listed(F.col("spans"), RULES).alias("spans"),
    )
