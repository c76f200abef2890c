"""Distributed operators against direct computations on small tables built here."""

import itertools
import random

from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlens.functions.expressions import days_late, month_diff, pct_half_up
from martlens.operators.graph import connected_components
from martlens.operators.pairs import both_directions, co_occurrence, memberships, prune_rare_items
from martlens.operators.ranking import global_ntile, global_row_number, tile_of_rank


def test_tile_formula_matches_sql_ntile(spark):
    rows = [(n, r) for n in range(1, 40) for r in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n long, r long")
    for k in (3, 5):
        ours = df.select("n", "r", tile_of_rank(F.col("r"), F.col("n"), k).alias("t"))
        ref = ours.withColumn("e", F.ntile(k).over(W.partitionBy("n").orderBy("r")))
        assert ref.where(F.col("t") != F.col("e")).count() == 0


def test_global_ntile_equals_window_ntile_with_heavy_ties(spark):
    random.seed(5)
    # Most values tie, as frequency does for one-time buyers; keys break the ties.
    rows = [(i, 1 if i % 10 else random.randint(1, 9)) for i in range(1, 1003)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(5)
    order = [F.desc("v"), F.asc("k")]
    ours = global_ntile(df, order, 5, "tile")
    ref = df.withColumn("expected", F.ntile(5).over(W.orderBy(*order)))
    joined = ours.join(ref, ["k", "v"])
    assert joined.count() == len(rows)
    assert joined.where(F.col("tile") != F.col("expected")).count() == 0


def test_global_row_number_is_a_permutation(spark):
    df = spark.range(0, 777).withColumn("v", F.col("id") % 13)
    ranked = global_row_number(df, [F.col("v"), F.col("id")], "rn")
    got = sorted(r.rn for r in ranked.select("rn").collect())
    assert got == list(range(1, 778))


def _brute_pairs(groups):
    counts = {}
    for items in groups.values():
        for a, b in itertools.combinations(sorted(set(items)), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    return counts


def test_co_occurrence_splits_large_groups_exactly(spark):
    random.seed(3)
    groups = {g: [random.randint(1, 30) for _ in range(random.randint(1, 6))] for g in range(200)}
    groups[999] = list(range(1, 61))  # one very large basket
    rows = [(g, i) for g, items in groups.items() for i in items] + [(1, 5), (1, 5)]  # repeated rows
    df = spark.createDataFrame(rows, "g long, i long")
    members = memberships(df, "g", "i")
    for chunk in (4, 1000):
        got = {(r.item_a, r.item_b): r.groups for r in co_occurrence(members, "g", "i", 1, chunk=chunk).collect()}
        assert got == _brute_pairs({g: v + ([5] if g == 1 else []) for g, v in groups.items()})
    pruned = prune_rare_items(members, "g", "i", 3)
    got = {(r.item_a, r.item_b): r.groups for r in co_occurrence(pruned, "g", "i", 3, chunk=4).collect()}
    expected = {k: v for k, v in _brute_pairs({g: v + ([5] if g == 1 else []) for g, v in groups.items()}).items() if v >= 3}
    assert got == expected
    directed = both_directions(co_occurrence(members, "g", "i", 1))
    assert directed.count() == 2 * len(_brute_pairs(groups | {1: groups[1] + [5]}))


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (10, 11), (4, 5), (5, 6), (6, 4), (20, 3), (7, 7)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 20: 1, 10: 10, 11: 10, 4: 4, 5: 4, 6: 4}


def test_column_helpers(spark):
    df = spark.createDataFrame(
        [("2023-12-31 23:59:00", "2024-01-01 00:00:00", -47, 1, 8), ("2024-01-31 00:00:00", "2024-02-01 00:00:00", -23, 5, 8)],
        "a string, b string, h int, num long, den long",
    ).select(F.to_timestamp_ntz("a").alias("a"), F.to_timestamp_ntz("b").alias("b"), "h", "num", "den")
    rows = df.select(month_diff("a", "b").alias("m"), days_late("h").alias("d"), pct_half_up(F.col("num"), F.col("den")).alias("p")).collect()
    assert [(r.m, r.d) for r in rows] == [(1, 1), (1, 0)]
    assert [r.p for r in rows] == [12.5, 62.5]
    # 1/3 and 2/3 round half up at the third decimal: 33.33 and 66.67.
    third = spark.createDataFrame([(1, 3), (2, 3), (1, 8000)], "n long, d long")
    assert [r.p for r in third.select(pct_half_up(F.col("n"), F.col("d")).alias("p")).collect()] == [33.33, 66.67, 0.01]


def test_connected_components_on_a_long_chain(spark):
    # A path 1-2-...-200 in shuffled edge order, plus a separate path 500-...-520.
    edges = [(i, i + 1) for i in range(1, 200)] + [(i + 1, i) for i in range(500, 520)]
    random.seed(1)
    random.shuffle(edges)
    got = {r.vertex: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**{i: 1 for i in range(1, 201)}, **{i: 500 for i in range(500, 521)}}
