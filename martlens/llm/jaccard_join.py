"""Link texts whose sets of word shingles are nearly equal, and group what is linked.

Equal sets are one *class* from the start.  For the others, each set is folded into blocks by exclusive-or
of its shingles' hashes.  A shingle that only one of two sets has changes one block, so sets that differ in
at most d shingles differ in at most d blocks.  Sets of similar size use the same number of blocks; of each
set the d + 1 blocks with most shingles are join keys, and by the pigeonhole principle any two sets
similar enough share one.  A small parity sketch, whose Hamming distance is never more than the
number of differing shingles, rules out most other pairs, and the texts of the rest are compared exactly.

A key's members are first compared with one of them.  Only members that are still in different groups are
then compared with each other, so large groups of near copies never turn into all of their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlens.llm.buffers import text_slices, utf8_buffer
from martlens.llm.shingles import mix, shingle_sets, word_hashes
from martlens.operators.graph import connected_components
from martlens.operators.lineage import written_table

SHINGLE_WORDS, PERCENT = 5, 80
# Sizes within a band differ by less than this factor.
BAND = 1.6
# A sketch tells sets apart whose allowed difference is well below half its bits: here sets of up to some 4,000 shingles.
SKETCH_WORDS = 32
SKETCH = ", ".join(f"s{k} long" for k in range(SKETCH_WORDS))


def most_different(size: np.ndarray, percent: int) -> np.ndarray:
    """Shingles in which a set of this size can differ from a similar one at most."""
    return size * (100 - percent) // percent


def band_of(size: np.ndarray) -> np.ndarray:
    return np.floor(np.log(np.maximum(size, 1)) / np.log(BAND) + 1e-9).astype(np.int64)


def block_keys(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of each set (sorted ``hashes``, ``sizes`` of them per set), and how many each set has."""
    spare = most_different(sizes, percent)
    own = band_of(sizes)
    reach = np.where(spare > 0, band_of(sizes * 100 // percent) - own + 1, 0)  # also bands of larger partners
    which = np.repeat(np.arange(len(sizes)), reach)
    band = own[which] + np.arange(len(which)) - np.repeat(np.cumsum(reach) - reach, reach)
    top = np.ceil(BAND ** (band + 1)).astype(np.int64)
    blocks = (most_different(top, percent) + 1) * 13 // 10 + 1
    starts = np.cumsum(sizes) - sizes
    taken = np.repeat(starts[which] - (np.cumsum(sizes[which]) - sizes[which]), sizes[which]) + np.arange(sizes[which].sum())
    values = hashes[taken]
    of = np.repeat(np.arange(len(which)), sizes[which])
    first = np.cumsum(blocks) - blocks
    cell = first[of] + ((values >> np.uint64(32)) * blocks[of].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    total = int(blocks.sum())
    count = np.bincount(cell, minlength=total)
    folded = np.zeros(total, np.uint64)
    if len(cell):
        begins = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        folded[cell[begins]] = np.bitwise_xor.reduceat(values, begins)
    set_of = np.repeat(np.arange(len(which)), blocks)
    place = np.arange(total) - first[set_of]
    key = mix(folded ^ mix((band[set_of] * 1_000_003 + place).astype(np.uint64)))
    order = np.lexsort((key, -count, set_of))
    keep = place < (spare[which] + 1)[set_of]  # after sorting, places count each set's fullest blocks
    return key[order][keep], np.bincount(which, spare[which] + 1, len(sizes)).astype(np.int64)


def parity_sketches(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of SKETCH_WORDS integers per set; each shingle (sorted ``hashes`` in every set) flips one bit of them."""
    sketch = np.zeros(len(sizes) * SKETCH_WORDS, np.uint64)
    if len(hashes):
        word = (hashes >> np.uint64(32)) * np.uint64(SKETCH_WORDS) >> np.uint64(32)
        cell = np.repeat(np.arange(len(sizes)), sizes) * SKETCH_WORDS + word.astype(np.int64)
        begins = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        sketch[cell[begins]] = np.bitwise_xor.reduceat(np.uint64(1) << (hashes & np.uint64(63)), begins)
    return sketch.view(np.int64).reshape(-1, SKETCH_WORDS)


def describe_sets(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Per document: doc_id, n_shingles, set_id (null without words), the parity sketch and join keys."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc_id")
            for first, last, raw, offsets in text_slices(batch.column("text")):
                hashes, sizes = shingle_sets(*word_hashes(raw, offsets), shingle_words)
                rows = last - first
                ends = np.concatenate(([0], np.cumsum(sizes)))
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)))
                set_id = mix((sums[ends[1:]] - sums[ends[:-1]]) + sizes.astype(np.uint64)).view(np.int64)
                sketch = parity_sketches(hashes, sizes)
                found, counts = block_keys(hashes, sizes, percent)
                lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32), pa.array(found.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(first, rows), pa.array(sizes), pa.array(set_id, mask=sizes == 0), *(pa.array(c.copy()) for c in sketch.T), lists],
                    ["doc_id", "n_shingles", "set_id", *(f"s{k}" for k in range(sketch.shape[1])), "keys"],
                )

    return documents.select("doc_id", "text").mapInArrow(describe, f"doc_id long, n_shingles long, set_id long, {SKETCH}, keys array<long>")


def may_be_similar(percent: int) -> Column:
    """True unless sizes or sketches of the pair's sides ``a`` and ``b`` rule the link out."""
    size_a, size_b = F.col("a.n_shingles"), F.col("b.n_shingles")
    distance = sum((F.bit_count(F.col(f"a.s{k}").bitwiseXOR(F.col(f"b.s{k}"))) for k in range(1, SKETCH_WORDS)), F.bit_count(F.col("a.s0").bitwiseXOR(F.col("b.s0"))))
    return (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent) & (distance * (100 + percent) <= (size_a + size_b) * (100 - percent))


def verified_links(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of classes whose texts are similar enough, compared in full."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            sides = [utf8_buffer(batch.column(c)) for c in ("text_a", "text_b")]
            for row in range(len(batch)):
                one, other = (
                    shingle_sets(*word_hashes(raw[at[row] : at[row + 1]], np.array([0, at[row + 1] - at[row]])), shingle_words)[0] for raw, at in sides
                )
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = (texts.select(F.col("set_id").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def around_busiest_members(shared: DataFrame) -> DataFrame:
    """Put the sets of all keys that have the same busiest member together, once each: hub, set_id, label.

    Long texts of one origin share very many keys, and each pair of them would be met once for every key.
    """
    busy = shared.groupBy("set_id").agg(F.count(F.lit(1)).alias("_keys"))
    hubs = shared.join(busy, "set_id").groupBy("key").agg(F.max(F.struct("_keys", "set_id"))["set_id"].alias("hub"))
    return shared.join(written_table(hubs), "key").select("hub", "set_id", "label").distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents linked by a shingle similarity of ``percent`` or more: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id reachable by links.  Words are separated by ASCII white space, A-Z count
    as a-z; a text of fewer words is one shingle.  Null, empty and blank texts are linked with nothing.
    """
    described = written_table(describe_sets(documents.where(F.col("doc_id").isNotNull()), shingle_words, percent))
    sketch = [f"s{k}" for k in range(SKETCH_WORDS)]
    classes = written_table(
        described.where(F.col("set_id").isNotNull())
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), *(F.min(c).alias(c) for c in ("n_shingles", *sketch)))
    )
    members = described.select("doc_id", "set_id", "keys").join(classes.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")
    by_key = W.partitionBy("key")
    shared = written_table(
        members.select("set_id", F.explode("keys").alias("key"))
        .withColumn("hub", F.min("set_id").over(by_key))
        .withColumn("last", F.max("set_id").over(by_key))
        .where(F.col("hub") < F.col("last"))
        .select("key", "set_id", "hub")
    )

    def described_pairs(pairs: DataFrame) -> DataFrame:
        one, other = (classes.select(F.col("set_id").alias(c), F.struct("n_shingles", *sketch).alias(f"_{c}")) for c in ("a", "b"))
        joined = pairs.join(one, "a").join(other, "b")
        return joined.select(F.struct(F.col("a").alias("set_id"), "_a.*").alias("a"), F.struct(F.col("b").alias("set_id"), "_b.*").alias("b"))

    hubs = shared.where(F.col("set_id") != F.col("hub")).select(F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct()
    hubs = described_pairs(hubs).where(may_be_similar(percent)).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
    wanted = shared.select("set_id").distinct().join(classes.select("set_id", "doc_id"), "set_id")
    texts = written_table(documents.select("doc_id", "text").join(wanted.hint("shuffle_hash"), "doc_id").select("set_id", "text"))
    links = written_table(verified_links(hubs, texts, shingle_words, percent))
    groups = connected_components(links, "a", "b")

    # Members of a key that the first comparison left in different groups meet each other.
    labelled = shared.join(groups.withColumnRenamed("vertex", "set_id"), "set_id", "left").select(
        "key", "set_id", F.coalesce("component", "set_id").alias("label")
    )
    open_ = labelled.withColumn("_low", F.min("label").over(by_key)).withColumn("_high", F.max("label").over(by_key)).where("_low < _high")
    open_ = written_table(around_busiest_members(written_table(open_.select("key", "set_id", "label"))))
    hubs_of = open_.groupBy("set_id").agg(F.collect_set("hub").alias("hubs"))
    open_ = written_table(open_.join(hubs_of, "set_id").join(classes.drop("doc_id"), "set_id"))
    apart = (F.col("a.hub") == F.col("b.hub")) & (F.col("a.set_id") < F.col("b.set_id")) & (F.col("a.label") != F.col("b.label"))
    first_meeting = F.array_min(F.array_intersect("a.hubs", "b.hubs")) == F.col("a.hub")  # each pair once, not at every hub
    rest = open_.alias("a").join(open_.alias("b"), apart & may_be_similar(percent) & first_meeting).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
    more = written_table(verified_links(rest, texts, shingle_words, percent))
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more), "a", "b")

    grouped = classes.select("set_id", "doc_id").join(groups.withColumnRenamed("vertex", "set_id"), "set_id", "left")
    grouped = written_table(grouped.select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component")))
    smallest = written_table(grouped.groupBy("component").agg(F.min("doc_id").alias("component_id")))
    named = written_table(grouped.join(smallest, "component").select("set_id", "component_id"))
    return described.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-equal documents: four-word shingles, similarity of 85 percent or more."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=4, percent=85)
