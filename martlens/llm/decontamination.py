"""Find benchmark passages in documents by winnowing.

Each text's words are hashed, and five consecutive words make a gram.  Of every six consecutive grams
the smallest hash is kept.  Two texts that share ten words in a row share six grams in a row and so
keep a common one: joining the kept grams finds every document that can hold a window of ten words.
Only those documents are then compared window by window.  Benchmark items of fewer than ten words are
too short for that promise; documents are searched for each of them as a whole.

Arrays are unfolded with the outer functions: for the inner ones Spark adds a filter on the array's size
and copies the whole computation into it.

All steps are DataFrame functions.  Hashes have 64 bits and stand for the words they are made of.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.words import words_of
from martlens.operators.lineage import written_table

WINDOW = 10
GRAM = 5


def _shifted(values: Column, by: int) -> Column:
    return F.slice(values, by + 1, F.greatest(F.size(values) - by, F.lit(0)))


def with_grams(df: DataFrame, hashes: str, size: int, name: str) -> DataFrame:
    """Add the hash of every ``size`` consecutive values, built from the hashes of halves."""
    made, total = {1: hashes}, 1
    parts = []
    while total * 2 <= size:
        step = f"_{hashes}{total * 2}"
        df = df.withColumn(step, F.zip_with(made[total], _shifted(F.col(made[total]), total), lambda a, b: F.xxhash64(a, b)))
        total *= 2
        made[total] = step
    at, rest = total, size - total
    parts = F.col(made[total])
    for power in sorted(made, reverse=True):
        if power <= rest:
            parts = F.zip_with(parts, _shifted(F.col(made[power]), at), lambda a, b: F.xxhash64(a, b))
            at, rest = at + power, rest - power
    whole = F.slice(parts, 1, F.greatest(F.size(hashes) - (size - 1), F.lit(0)))
    return df.withColumn(name, whole).drop(*(x for x in made.values() if x != hashes))


def with_fingerprints(df: DataFrame, hashes: str, name: str, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Add the distinct smallest gram hashes of every ``window - gram + 1`` consecutive grams."""
    df = with_grams(df, hashes, gram, "_low1")
    span, width = window - gram + 1, 1
    while width < span:
        step = min(width, span - width)
        low = F.col(f"_low{width}")
        df = df.withColumn(f"_low{width + step}", F.zip_with(low, _shifted(low, step), lambda a, b: F.least(a, b))).drop(f"_low{width}")
        width += step
    return df.withColumn(name, F.array_distinct(f"_low{width}")).drop(f"_low{width}")


def _hashed(texts: DataFrame, key: str) -> DataFrame:
    words = texts.select(key, words_of(F.col("text")).alias("_words"))
    return words.select(key, F.transform("_words", lambda w: F.xxhash64(w)).alias("h"))


def benchmark_windows(benchmark: DataFrame, short_sizes: list[int], window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: ``size`` in words, ``gram`` (its hash) and ``items`` that hold it."""
    hashed = _hashed(benchmark.where(F.col("item_id").isNotNull()), "item_id")
    parts = [
        with_grams(hashed.where(F.size("h") >= n if n == window else F.size("h") == n), "h", n, "g").select(
            "item_id", F.lit(n).alias("size"), F.explode_outer("g").alias("gram")
        )
        for n in [window, *short_sizes]
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("size", "gram").agg(F.collect_set("item_id").alias("items"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside a benchmark window) and the sorted ``items``.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text.  Null or empty texts have no words
    and no hits, and an item without words matches nothing; equal items are all reported.
    """
    sizes = _hashed(benchmark, "item_id").select(F.size("h").alias("n")).where(F.col("n").between(1, window - 1))
    short_sizes = sorted(r["n"] for r in sizes.distinct().collect())  # fewer than `window` numbers
    windows = written_table(benchmark_windows(benchmark, short_sizes, window))
    marks = with_fingerprints(_hashed(benchmark, "item_id"), "h", "f", window).where(F.size("h") >= window)
    marks = marks.select(F.explode_outer("f").alias("mark")).unionByName(windows.where(F.col("size") < window).select(F.col("gram").alias("mark")))
    marks = written_table(marks.distinct().withColumn("known", F.lit(True)))

    texts = with_fingerprints(_hashed(documents, "doc_id"), "h", "f", window)
    for n in short_sizes:
        texts = with_grams(texts, "h", n, "_short").withColumn("f", F.array_union("f", "_short")).drop("_short")
    # The rows of one document stay together, so they are summed up before the shuffle.
    sized = texts.select("doc_id", F.size("h").cast("long").alias("n_words"), "f")
    marked = sized.select("doc_id", "n_words", F.explode_outer("f").alias("mark"))
    counted = written_table(
        marked.join(marks, "mark", "left").groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.max("known").alias("suspect"))
    )

    # Stored alone, the few suspects' ids have a known size, and Spark can spare the texts a shuffle.
    suspect_ids = written_table(counted.where("suspect").select("doc_id"))
    suspects = _hashed(documents.join(suspect_ids, "doc_id", "left_semi"), "doc_id")
    places = reduce(
        DataFrame.unionByName,
        [
            with_grams(suspects, "h", n, "g").select("doc_id", F.lit(n).alias("size"), F.posexplode_outer("g").alias("start", "gram"))
            for n in [window, *short_sizes]
        ],
    )
    found = places.join(windows, ["size", "gram"]).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "size"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )

    def extend(seen: Column, span: Column) -> Column:
        stop = span["start"] + span["size"]
        new = F.greatest(stop - F.greatest(seen["stop"], span["start"]), F.lit(0))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(seen["stop"], stop).alias("stop"))

    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("stop"))
    hit = F.aggregate("spans", zero, extend, lambda seen: seen["n"].cast("long"))
    return counted.select("doc_id", "n_words").join(found.select("doc_id", hit.alias("n_hit"), "items"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast(benchmark.select(F.array("item_id")).schema[0].dataType)).alias("items"),
    )


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark windows of ten words in all documents."""
    found = find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
