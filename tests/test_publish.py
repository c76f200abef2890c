"""Jobs that write tables replace earlier results whole and report what they wrote."""

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from conftest import data_dir
from martlens.plans.publish import PUBLISHED, analysis_results_publish, business_questions_run, customer_mart_build, fact_repeat_cleanup, sales_mart_build
from martlens.sources.warehouse import Warehouse, declared_schema


def small_warehouse(spark, customers):
    """Customers with one delivered order of one item, payment and review each; fact rows are loaded twice."""
    rows, key = spark.range(customers), F.col("id")

    def table(name, **values):
        return rows.select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in declared_schema(name)))

    facts = {
        "fact_order_items": table("fact_order_items", order_id=key, order_item_id=F.lit(1), product_key=key, price=F.lit(5)),
        "fact_payments": table("fact_payments", order_id=key, payment_seq=F.lit(1), value=F.lit(5)),
        "fact_reviews": table("fact_reviews", review_id=key, order_id=key, score=F.lit(4)),
    }
    ordered = F.lit("2024-05-01 12:00:00")
    return Warehouse(spark, tables={
        "dim_customers": table("dim_customers", customer_key=key),
        "dim_products": table("dim_products", product_key=key),
        "fact_orders": table("fact_orders", order_id=key, customer_key=key, order_status=F.lit("delivered"), order_purchase_timestamp=ordered),
        **{name: fact.unionAll(fact) for name, fact in facts.items()},
    })


def test_publish_replaces_tables_on_rerun(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r.analysis: r.rows_written for r in analysis_results_publish(wh, output_root=out).collect()}
    second = {r.analysis: r.rows_written for r in analysis_results_publish(wh, output_root=out).collect()}
    assert first == second and set(first) == set(PUBLISHED)
    for name, n in second.items():
        assert spark.read.parquet(os.path.join(out, "results", name)).count() == n
        assert PUBLISHED[name](wh).count() == n


def test_repeat_cleanup_keeps_one_of_each_row(spark):
    wh = Warehouse(spark, data_dir("odd"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = {r.table_name: r for r in fact_repeat_cleanup(wh, output_root=out).collect()}
    for name in ("fact_order_items", "fact_payments", "fact_reviews"):
        raw = wh.table(name)
        clean = spark.read.parquet(os.path.join(out, "clean", name))
        r = report[name]
        assert r.rows_in == raw.count()
        assert r.rows_out == clean.count() == raw.distinct().count()
        assert clean.exceptAll(raw.distinct()).count() == 0
        assert r.repeats_dropped == r.rows_in - r.rows_out
    conflicts = spark.read.parquet(os.path.join(out, "clean", "fact_reviews_conflicts"))
    assert conflicts.select("review_id").distinct().count() == report["fact_reviews"].conflicting_keys


def test_business_questions_run_hands_back_every_statement(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    got = {r.statement for r in business_questions_run(wh).select("statement").distinct().collect()}
    assert "sales_by_state" in got and "review_score_by_delay" in got
    assert business_questions_run(wh).where(F.col("row").isNull()).count() == 0


def test_sales_mart_keeps_every_item_once(spark):
    wh = Warehouse(spark, data_dir("odd"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(2):
        mart = sales_mart_build(wh, output_root=out)
    lost = spark.read.parquet(os.path.join(out, "mart", "items_without_order"))
    keys = ["order_id", "order_item_id"]
    both = mart.select(keys).unionAll(lost.select(keys))
    assert both.count() == both.distinct().count() == wh.fact_order_items.select(keys).distinct().count()


def test_customer_rows_stay_readable_when_the_table_is_replaced(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    large, small = small_warehouse(spark, 300), small_warehouse(spark, 20)
    first = customer_mart_build(large, output_root=out)
    second = customer_mart_build(small, output_root=out)
    assert first.count() == large.dim_customers.count()
    table = spark.read.parquet(os.path.join(out, "mart", "customers"))
    assert table.count() == second.count() == small.dim_customers.count()
    assert table.exceptAll(second).count() == 0


def test_overlapping_customer_tables_leave_one_runs_rows(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sources = [small_warehouse(spark, n) for n in (300, 20, 300, 20)]
    with ThreadPoolExecutor(4) as pool:
        customers = list(pool.map(lambda wh: customer_mart_build(wh, output_root=out).count(), sources))
    assert customers == [wh.dim_customers.count() for wh in sources]
    assert spark.read.parquet(os.path.join(out, "mart", "customers")).count() in customers


def test_overlapping_cleanups_leave_one_runs_rows(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sources = [small_warehouse(spark, n) for n in (300, 20, 300, 20)]
    with ThreadPoolExecutor(4) as pool:
        reports = list(pool.map(lambda wh: fact_repeat_cleanup(wh, output_root=out).collect(), sources))
    assert reports[0] == reports[2] != reports[1] == reports[3]
    for k, name in enumerate(("fact_order_items", "fact_payments", "fact_reviews")):
        assert spark.read.parquet(os.path.join(out, "clean", name)).count() in {r[k].rows_out for r in reports}
