"""Queries without one exact SQL statement, against brute force or their stated tolerance."""

import math
import unicodedata

import duckdb
import numpy as np

from conftest import data_dir
from martlens.plans.basket import also_bought_products, product_bundle_components
from martlens.plans.sketches import LEVELS, approx_distinct_buyers_by_month, approx_order_value_quantiles
from martlens.sources.warehouse import Warehouse


def test_distinct_buyer_estimates_within_two_percent(spark):
    folder = data_dir("sf0.01")
    got = approx_distinct_buyers_by_month(Warehouse(spark, folder)).collect()
    con = duckdb.connect()
    exact = dict(
        ((r[0], (r[1], r[2], r[3])) for r in con.execute(
            f"""SELECT date_trunc('month', o.order_purchase_timestamp)::DATE, count(DISTINCT o.order_id),
                   count(DISTINCT o.customer_key), count(DISTINCT i.product_key)
                FROM read_parquet('{folder}/fact_orders.parquet') o
                LEFT JOIN read_parquet('{folder}/fact_order_items.parquet') i ON o.order_id = i.order_id GROUP BY 1"""
        ).fetchall())
    )
    assert len(got) == len(exact)
    for r in got:
        orders, buyers, products = exact[r.month_start]
        assert r.orders == orders
        for est, true in ((r.buyers, buyers), (r.products, products)):
            assert abs(est - true) <= (1 if true < 50 else 0.02 * true)


def test_order_value_quantiles_within_one_percentile(spark):
    folder = data_dir("sf0.01")
    got = approx_order_value_quantiles(Warehouse(spark, folder)).collect()
    con = duckdb.connect()
    values = {}
    for state, v in con.execute(
        f"""SELECT CASE WHEN c.customer_key IS NULL THEN 'UNKNOWN' ELSE c.customer_state END, sum(i.price)::DOUBLE
            FROM read_parquet('{folder}/fact_orders.parquet') o
            JOIN read_parquet('{folder}/fact_order_items.parquet') i ON o.order_id = i.order_id
            LEFT JOIN read_parquet('{folder}/dim_customers.parquet') c ON o.customer_key = c.customer_key
            WHERE o.order_status = 'delivered' GROUP BY o.order_id, 1"""
    ).fetchall():
        values.setdefault(state, []).append(v)

    def exact_q(xs, p):
        p = min(max(p, 0.0), 1.0)
        xs = sorted(xs)
        for i, x in enumerate(xs, start=1):
            if i / len(xs) >= p - 1e-12:
                return x
        return xs[-1]

    assert len(got) == len(values) * len(LEVELS)
    for r in got:
        xs = values[r.customer_state]
        assert r.orders == len(xs)
        assert exact_q(xs, r.p - 0.01) <= r.value <= exact_q(xs, r.p + 0.01)


def test_bundles_match_union_find(spark):
    folder = data_dir("sf0.01")
    got = {r.product_key: (r.component, r.component_size) for r in product_bundle_components(Warehouse(spark, folder)).collect()}
    con = duckdb.connect()
    links = con.execute(
        f"""WITH m AS (SELECT DISTINCT order_id, product_key FROM read_parquet('{folder}/fact_order_items.parquet'))
            SELECT a.product_key, b.product_key FROM m a JOIN m b ON a.order_id = b.order_id AND a.product_key < b.product_key
            GROUP BY 1, 2 HAVING count(*) >= 2"""
    ).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    assert got == expected


def test_bought_together_equals_the_full_pair_count_on_dense_baskets(spark):
    random = np.random.default_rng(5)
    bought = {(int(c), int(p)) for c, p in zip(random.integers(0, 12, 90), random.geometric(0.08, 90))}
    bought |= {(99, p) for p in range(1, 40)}  # one customer who bought nearly everything
    orders = spark.createDataFrame([(c, c, "delivered") for c in {c for c, _ in bought}], "order_id long, customer_key long, order_status string")
    items = spark.createDataFrame(sorted(bought), "order_id long, product_key long")
    buyers = {}
    for customer, product in bought:
        buyers.setdefault(product, set()).add(customer)
    expected = set()
    for a in buyers:
        partners = sorted((-len(buyers[a] & buyers[b]), b) for b in buyers if b != a and buyers[a] & buyers[b])
        expected |= {(a, rank, b, -n, len(buyers[a])) for rank, (n, b) in enumerate(partners[:5], 1)}
    got = also_bought_products(Warehouse(spark, tables={"fact_orders": orders, "fact_order_items": items})).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
