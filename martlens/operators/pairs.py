"""Co-occurrence counting: how many groups (orders, customers) hold both items of a pair.

Memberships are de-duplicated and, when a minimum count is asked for, items seen in too
few groups are pruned before any pair is formed (a pair can never be more frequent than
either item).  Pairs are formed by a self-join on the group key.  A large group would put
all of its pairs into one task, so every group is cut into ``ceil(size / chunk)`` hash
buckets of items and each unordered pair of buckets becomes its own join key: a group of
n items then spreads its n*n/2 pairs over about (n/chunk)^2/2 tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items per bucket of one group; groups up to this size are joined whole.
DEFAULT_CHUNK = 256


def memberships(df: DataFrame, group: str, item: str) -> DataFrame:
    """Distinct (group, item) rows with non-null keys."""
    return df.select(group, item).where(F.col(group).isNotNull() & F.col(item).isNotNull()).distinct()


def prune_rare_items(members: DataFrame, group: str, item: str, min_groups: int) -> DataFrame:
    """Keep only items that occur in at least ``min_groups`` groups."""
    if min_groups <= 1:
        return members
    frequent = members.groupBy(item).agg(F.count(F.lit(1)).alias("_g")).where(F.col("_g") >= min_groups)
    return members.join(frequent.select(item), item, "left_semi")


def co_occurrence(
    members: DataFrame,
    group: str,
    item: str,
    min_groups: int = 1,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Unordered pairs (item_a < item_b) with the number of groups holding both.

    ``members`` must already be distinct (group, item) rows.  Returns columns
    ``item_a, item_b, groups`` for pairs in at least ``min_groups`` groups.
    """
    sized = members.join(
        members.groupBy(group).agg(F.count(F.lit(1)).alias("_size")), group
    ).withColumn("_k", F.greatest(F.lit(1), F.ceil(F.col("_size") / chunk)).cast("int"))
    bucketed = sized.withColumn("_b", F.pmod(F.xxhash64(F.col(item)), F.col("_k")).cast("int"))
    # Each member visits every bucket pair it belongs to: (min(b, x), max(b, x)) for x in 0..k-1.
    spread = bucketed.withColumn("_x", F.explode(F.sequence(F.lit(0), F.col("_k") - 1))).select(
        F.col(group),
        F.col(item),
        F.col("_b"),
        F.least("_b", "_x").alias("_lo"),
        F.greatest("_b", "_x").alias("_hi"),
    )
    left = spread.select(
        F.col(group), F.col("_lo"), F.col("_hi"), F.col(item).alias("item_a"), F.col("_b").alias("_ba")
    )
    right = spread.select(
        F.col(group), F.col("_lo"), F.col("_hi"), F.col(item).alias("item_b"), F.col("_b").alias("_bb")
    )
    pairs = left.join(right, [group, "_lo", "_hi"]).where(
        (F.col("item_a") < F.col("item_b"))
        & (F.least("_ba", "_bb") == F.col("_lo"))
        & (F.greatest("_ba", "_bb") == F.col("_hi"))
    )
    counted = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("groups"))
    if min_groups > 1:
        counted = counted.where(F.col("groups") >= min_groups)
    return counted


def both_directions(pairs: DataFrame, a: str = "item_a", b: str = "item_b") -> DataFrame:
    """Turn unordered pairs into directed ones: (a, b) and (b, a)."""
    rest = [c for c in pairs.columns if c not in (a, b)]
    return pairs.select(F.col(a), F.col(b), *rest).unionByName(
        pairs.select(F.col(b).alias(a), F.col(a).alias(b), *rest)
    )
