"""Analyses of histories and effects, against plain versions and planted effects."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from martlens.operators.additive_effects import additive_effects
from martlens.plans import basket, delivery, reviews
from martlens.sources.warehouse import Warehouse


def small_warehouse(spark, **tables):
    """A warehouse of made-up rows, given as (schema, rows)."""
    return Warehouse(spark, tables={name: spark.createDataFrame(rows, schema) for name, (schema, rows) in tables.items()})


def test_later_deliveries_change_no_earlier_history(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    cut = F.lit("2024-03-01").cast("timestamp_ntz")
    changed = wh.fact_orders.withColumn("estimated_timestamp", F.when(F.col("delivered_timestamp") >= cut, F.lit("2020-01-01").cast("timestamp_ntz")).otherwise(F.col("estimated_timestamp")))
    other = Warehouse(spark, tables={"fact_orders": changed, "fact_order_items": wh.fact_order_items})
    early = [sorted(map(tuple, delivery.seller_history_at_purchase(w).where(F.col("order_purchase_timestamp") <= cut).collect())) for w in (wh, other)]
    assert early[0] == early[1] and any(row[4] for row in early[0])


def test_a_busy_seller_is_spread_by_day(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    plan = delivery.seller_history_at_purchase(wh)._jdf.queryExecution().optimizedPlan().toString()
    windows = re.findall(r"windowspecdefinition\((.*?) ASC", plan)
    # Events are put in order within a seller's day; only sums per day are put in order within a seller.
    assert len(windows) == 4 and all(re.match(r"seller_key#\d+L?, (_day#\d+, _at#\d+|_day#\d+)$", w) for w in windows), windows


def test_fair_delivery_days_predict_later_ones_better(spark):
    # Made-up sellers with their own speed; most have few orders, on which their plain mean says little.
    choose = random.Random(12)
    start, speeds, orders, items = dt.datetime(2024, 1, 1), {}, [], []
    for seller in range(80):
        speeds[seller] = choose.gauss(10, 1)
        for _ in range(choose.choice([2, 3, 4, 50])):
            days = dt.timedelta(days=max(0.1, choose.gauss(speeds[seller], 4)))
            items.append((len(orders), seller))
            orders.append((len(orders), "delivered", start, start + days, start))
    wh = small_warehouse(
        spark,
        fact_orders=("order_id long, order_status string, order_purchase_timestamp timestamp_ntz, delivered_timestamp timestamp_ntz, estimated_timestamp timestamp_ntz", orders),
        fact_order_items=("order_id long, seller_key long", items),
    )
    rows = delivery.seller_service_ranking(wh).collect()
    raw, fair = (sum((r[c] - speeds[r.seller_key]) ** 2 for r in rows) for c in ("avg_delivery_days", "fair_delivery_days"))
    assert fair < raw / 2 and sorted(r.service_rank for r in rows) == [*range(1, 81)]


def exact_effects(cases, factors):
    """Effects by solving the whole system at once; cases are (levels, deviation)."""
    levels = sorted({(f, x) for row, _ in cases for f, x in zip(factors, row)})
    matrix = np.zeros((len(cases), len(levels)))
    for k, (row, _) in enumerate(cases):
        for f, x in zip(factors, row):
            matrix[k, levels.index((f, x))] = 1
    solution = np.linalg.solve(matrix.T @ matrix + np.eye(len(levels)), matrix.T @ np.array([y for _, y in cases]))
    return dict(zip(levels, solution))


def test_additive_effects_equal_the_exact_solution(spark):
    choose = random.Random(4)
    factors = ("one", "other", "third")
    cases = [((choose.choice("abc"), f"s{choose.randrange(20)}", f"p{choose.randrange(60)}"), choose.gauss(0, 2)) for _ in range(500)]
    rows = spark.createDataFrame([(*levels, 1, y) for levels, y in cases], "one string, other string, third string, n int, total double")
    got = {(r.factor, r.level): r.effect for r in additive_effects(rows, factors).collect()}
    assert got == pytest.approx(exact_effects(cases, factors), abs=1e-3)
    assert additive_effects(rows.limit(0), factors).collect() == []


def test_planted_delay_and_seller_effects_are_told_apart(spark):
    # Made-up orders: late ones lose two points, seller 3 loses one; seller 3 is also late more often.
    choose = random.Random(6)
    orders, items, scores = [], [], []
    for k in range(6000):
        seller = choose.randrange(6)
        late = choose.random() < (0.6 if seller == 3 else 0.1)
        orders.append((k, "delivered", -48 if late else 0))
        items.append((k, seller, seller * 10 + choose.randrange(10)))
        scores.append((k, 5 - 2 * late - (seller == 3)))
    wh = small_warehouse(
        spark,
        fact_orders=("order_id long, order_status string, diff_hours_delivered_to_estimated int", orders),
        fact_order_items=("order_id long, seller_key long, product_key long", items * 2),
        fact_reviews=("order_id long, score int", scores),
    )
    got = {(r.factor, r.level): r for r in reviews.delay_or_product_effect(wh).collect()}
    late, on_time = got["delay", "small"], got["delay", "On time"]
    assert on_time.adjusted_score - late.adjusted_score == pytest.approx(2, abs=0.05)
    assert on_time.avg_score - late.avg_score > 2.2
    # The products of a seller carry part of its effect.
    effect = {s: got["seller", str(s)].adjusted_score + np.mean([got["product", str(s * 10 + p)].adjusted_score for p in range(10)]) for s in range(6)}
    assert np.mean([effect[s] for s in range(6) if s != 3]) - effect[3] == pytest.approx(1, abs=0.05)
    assert sum(got["seller", str(s)].orders for s in range(6)) == 6000


def test_sequences_equal_a_plain_count(spark):
    # Made-up purchases of four categories; one customer buys very often.
    choose = random.Random(9)
    orders, items, number = [], [], 0
    start = dt.datetime(2024, 1, 1)
    for customer in [None, *range(40)]:
        for _ in range(25 if customer == 7 else choose.randrange(5)):
            orders.append((number, customer, start + dt.timedelta(days=choose.randrange(30))))
            items += [(number, choose.randrange(5)) for _ in range(choose.randrange(3))]
            number += 1
    wh = small_warehouse(
        spark,
        fact_orders=("order_id long, customer_key long, order_purchase_timestamp timestamp_ntz", orders),
        fact_order_items=("order_id long, product_key long", items),
        dim_products=("product_key long, product_category string", [(0, "a"), (1, "b"), (2, "c"), (3, "d"), (4, None)]),
    )
    baskets = defaultdict(lambda: defaultdict(set))
    when = {number: (customer, at) for number, customer, at in orders}
    for number, item in items:
        customer, at = when[number]
        if customer is not None and item < 4:
            baskets[customer][at].add("abcd"[item])

    def follows(history, steps):
        history = iter(history)
        return all(any(step in basket for basket in history) for step in steps)

    histories = [[day for _, day in sorted(own.items())] for own in baskets.values()]
    counts = Counter()
    for length in range(1, 7):
        for steps in product("abcd", repeat=length):
            counts[steps] = sum(follows(h, steps) for h in histories)
    expected = {
        "|".join(s): (len(s), n, n / len(histories), 100 * n / counts[s[:-1]]) for s, n in counts.items() if len(s) > 1 and n >= 3
    }
    got = {r.sequence: tuple(r)[1:] for r in basket.next_purchase_sequences(wh, min_share=2.5 / len(histories)).collect()}
    assert got.keys() == expected.keys() and max(v[0] for v in got.values()) < 6
    assert all(got[s] == pytest.approx(expected[s]) for s in got)
