"""Stock, marketing and delivery planning, against plain versions and held-out months."""

import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from martlens.plans import delivery, marketing, stock
from martlens.sources.warehouse import Warehouse

CUT = dt.datetime(2024, 7, 1)


def small_warehouse(spark, **tables):
    """A warehouse of made-up rows, given as (schema, rows)."""
    return Warehouse(spark, tables={name: spark.createDataFrame(rows, schema) for name, (schema, rows) in tables.items()})


def test_reorder_levels_equal_a_plain_convolution(spark):
    # Made-up orders of March and a few of April; product 0 sells much more than the others.
    choose = random.Random(3)
    orders, items = [], []
    for k in range(500):
        day = dt.datetime(2024, 3, 1) + dt.timedelta(days=choose.randrange(34), hours=choose.randrange(24))
        wait = choose.choice([dt.timedelta(days=2), dt.timedelta(hours=choose.randrange(-5, 150)), None])
        orders.append((k, choose.choice(["delivered", "delivered", "shipped"]), day, None if wait is None else day + wait))
        items += [(k, n, choose.choice([0, 0, 0, *range(12)])) for n in range(choose.randrange(4))]
    schema = "order_id long, order_status string, order_purchase_timestamp timestamp_ntz, delivered_timestamp timestamp_ntz"
    item_schema = "order_id long, order_item_id int, product_key long"
    wh = small_warehouse(spark, fact_orders=(schema, orders), fact_order_items=(item_schema, items + items[:50]))

    waits = Counter(max(0, -((a - b) // dt.timedelta(days=1))) for _, s, a, b in orders if s == "delivered" and b)
    total = sum(waits.values())
    expected = {}
    for product in {p for _, _, p in items}:
        sold = Counter(orders[k][2].date() for k, _, p in items if p == product and orders[k][2].month == 3)
        if not sold:
            continue
        day = np.bincount(list(sold.values())) / 31
        day[0] = 1 - len(sold) / 31
        demand, sums = np.zeros(1 + max(waits) * (len(day) - 1)), np.ones(1)
        for n in range(max(waits) + 1):
            demand[: len(sums)] += waits[n] / total * sums
            sums = np.convolve(sums, day)
        units = sum(sold.values())
        mean = sum(n * c for n, c in waits.items()) / total
        expected[product] = (units, pytest.approx(units / 31 * mean), int(np.argmax(np.cumsum(demand) >= 0.95)))
    got = {r.product_key: tuple(r)[1:] for r in stock.reorder_levels(wh).collect()}
    assert got == expected and got[0][2] > 10

    undelivered = small_warehouse(spark, fact_orders=(schema, [(1, "shipped", dt.datetime(2024, 3, 1), None)]), fact_order_items=(item_schema, [(1, 1, 5)]))
    assert [tuple(r) for r in stock.reorder_levels(undelivered).collect()] == [(5, 1, None, None)]
    empty = small_warehouse(spark, fact_orders=(schema, []), fact_order_items=(item_schema, []))
    assert stock.reorder_levels(empty).collect() == []


def test_non_negative_fit_finds_the_least_error():
    random_numbers = np.random.default_rng(5)
    for _ in range(200):
        x = random_numbers.random((12, 4)) * [1, 100, 1e4, 1]
        y = x @ random_numbers.normal(size=4) + random_numbers.normal(size=12)
        errors = [(y**2).sum()]
        for some in itertools.chain.from_iterable(itertools.combinations(range(4), n) for n in range(1, 5)):
            factors = np.linalg.lstsq(x[:, some], y, rcond=None)[0]
            if (factors >= 0).all():
                errors.append(((x[:, some] @ factors - y) ** 2).sum())
        found = marketing.non_negative_fit(x, y)
        assert (found >= 0).all() and ((x @ found - y) ** 2).sum() == pytest.approx(min(errors))


def test_planted_channel_effects_are_recovered(spark):
    # Made-up spending: ten customers a month come anyway, "a" brings 0.05 for each unit of pressure, "b" none.
    choose = random.Random(8)
    spend, orders, pressure, brought = [], [], 0.0, 0
    for month in range(24):
        start = dt.date(2023 + month // 12, month % 12 + 1, 1)
        paid = 100 * choose.randrange(20) if month != 5 else None
        spend += [(start, "a", paid), (start, "b", choose.randrange(1000))]
        pressure = (paid or 0) + 0.5 * pressure
        brought += round(0.05 * pressure)
        at = dt.datetime.combine(start, dt.time(12))
        orders += [(len(orders) + k, len(orders) + k, at) for k in range(10 + round(0.05 * pressure))]
    wh = small_warehouse(
        spark,
        fact_orders=("order_id long, customer_key long, order_purchase_timestamp timestamp_ntz", orders),
        marketing_spend=("month_start date, channel string, spend int", spend),
    )
    got = {r.channel: r for r in marketing.channel_contribution(wh).collect()}
    assert got["a"].carry_over == got["b"].carry_over == 0.5
    assert got["a"].new_customers == pytest.approx(brought, rel=0.02) and got["b"].new_customers < 0.02 * brought
    assert got["a"].spend == sum(s or 0 for _, c, s in spend if c == "a")


def test_expected_value_beats_a_constant_on_later_months(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))
    later = wh.fact_orders.where(F.col("order_purchase_timestamp") >= CUT)
    prices = wh.fact_order_items.groupBy("order_id").agg(F.sum("price").cast("double").alias("price"))
    real = later.join(prices, "order_id", "left").groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.when(F.col("order_status") == "delivered", F.col("price"))).alias("revenue")
    )
    value = marketing.expected_customer_value(wh)
    rows = value.where("run = 'backtest'").join(real, "customer_key", "left").fillna(0).toPandas()
    assert ((rows.expected_orders - rows.orders) ** 2).mean() < 0.95 * rows.orders.var(ddof=0)
    best = rows.sort_values(["expected_revenue", "customer_key"], ascending=[False, True]).head(-(-len(rows) // 10))
    assert best.revenue.sum() >= 0.25 * rows.revenue.sum()
    assert value.where("run = 'current'").count() == wh.fact_orders.agg(F.count_distinct("customer_key")).first()[0]
    # Nothing purchased later has any influence.
    past = Warehouse(spark, tables={"fact_orders": wh.fact_orders.where(F.col("order_purchase_timestamp") < CUT), "fact_order_items": wh.fact_order_items})
    again = {r.customer_key: r.expected_revenue for r in marketing.expected_customer_value(past).where("run = 'backtest'").collect()}
    assert again == pytest.approx(dict(zip(rows.customer_key, rows.expected_revenue)))


def test_promises_cost_less_than_one_for_all(spark):
    wh = Warehouse(spark, data_dir("sf0.1"))
    days = F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"), F.col("delivered_timestamp")) / 86400
    delivered = wh.fact_orders.where("order_status = 'delivered' and delivered_timestamp is not null").withColumn("days", days)
    constant = delivered.where(F.col("order_purchase_timestamp") < CUT).agg(F.percentile("days", 0.9)).first()[0]
    promises = delivery.delivery_date_promise(wh)
    scored = wh.fact_orders.where(F.col("order_purchase_timestamp") >= CUT)
    assert promises.where("promised_days >= 0").count() == scored.count() == promises.select("order_id").distinct().count()
    rows = delivered.join(promises, "order_id").select("days", "promised_days").toPandas()

    def cost(promised):
        early = promised - rows.days
        return np.where(early > 0, 0.1 * early, -0.9 * early).mean()

    assert cost(rows.promised_days) < 0.92 * cost(constant)
    assert 0.87 < (rows.days <= rows.promised_days).mean() < 0.93
