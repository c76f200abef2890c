"""Drifted tables, short histories, replaced source files and very active customers."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from martlens.plans import checks, customers, products, profiling, sales
from martlens.sources.warehouse import TABLES, Warehouse
from martlens.streaming.jobs import streaming_daily_revenue, streaming_review_scores
from martlens.streaming.upsert import stream_folder


def test_missing_column_stops_every_analysis(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    Warehouse(spark, data_dir("sf0.001")).fact_orders.drop("order_status").write.parquet(f"{root}/fact_orders.parquet")
    with pytest.raises(ValueError, match="order_status"):
        sales.order_status_funnel(spark, root)


def test_every_schema_difference_is_reported_and_stops_analyses(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = Warehouse(spark, data_dir("sf0.001"))
    src.fact_payments.withColumnRenamed("type", "Type").write.parquet(f"{root}/fact_payments.parquet")
    changed = src.fact_orders.drop("order_status").withColumn("note", F.lit(1)).withColumn("customer_key", F.col("customer_key").cast("int"))
    changed.write.parquet(f"{root}/fact_orders.parquet")
    report = {(r.table_name, r.column_name): (r.declared_type, r.found_type, r.status) for r in checks.warehouse_schema_check(spark, root).collect()}
    assert report["fact_payments", "type"] == ("string", "string", "ok")
    assert report["fact_orders", "order_status"] == ("string", None, "missing")
    assert report["fact_orders", "note"] == (None, "int", "unexpected")
    assert report["fact_orders", "customer_key"] == ("bigint", "int", "type_mismatch")
    assert report["dim_sellers", "seller_key"] == ("bigint", None, "missing")
    assert sales.payment_type_mix(spark, root).columns[0] == "type" and sales.payment_type_mix(spark, root).count() > 0
    src.fact_payments.withColumn("note", F.lit(1)).write.mode("overwrite").parquet(f"{root}/fact_payments.parquet")
    with pytest.raises(ValueError, match="note"):
        sales.payment_type_mix(spark, root)


def test_catalog_lists_stored_columns(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(dt.date(2024, 1, 1), "search", None)], "month_start date, Channel string, spend decimal(12,2)").write.parquet(f"{root}/marketing_spend.parquet")
    assert [tuple(r) for r in profiling.catalog_columns(spark, root).collect()] == [
        ("marketing_spend", "month_start", 1, "date", "YES"),
        ("marketing_spend", "channel", 2, "string", "YES"),
        ("marketing_spend", "spend", 3, "decimal(12,2)", "YES"),
    ]


def test_growth_of_a_short_history_is_empty(spark):
    wh = Warehouse(spark, data_dir("sf0.001"))
    early = wh.fact_orders.where(F.col("order_purchase_timestamp") < F.lit("2023-07-01").cast("timestamp_ntz"))
    short = Warehouse(spark, tables={t: early if t == "fact_orders" else wh.table(t) for t in TABLES})
    assert products.category_yoy_growth(short).collect() == []


def test_replaced_source_file_starts_anew_and_keeps_one_row_per_day(spark):
    src = Warehouse(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src.fact_order_items.write.parquet(f"{root}/fact_order_items.parquet")
    path = f"{root}/fact_orders.parquet"
    days = {}
    for part in (F.col("order_id") % 3 == 0, F.lit(True)):
        src.fact_orders.where(part).coalesce(1).write.mode("overwrite").parquet(path)
        days = {r.order_date: r.orders for r in streaming_daily_revenue(spark, root).collect()}
    expected = src.fact_orders.where("order_status = 'delivered'").join(src.fact_order_items, "order_id")
    expected = expected.groupBy(F.to_date("order_purchase_timestamp").alias("d")).agg(F.count_distinct("order_id").alias("n"))
    assert days == {r.d: r.n for r in expected.collect()}
    src.fact_orders.limit(50).write.mode("append").parquet(path)
    rows = streaming_daily_revenue(spark, root)
    assert rows.count() == rows.select("order_date").distinct().count()
    assert "generation=1" in stream_folder(spark, "daily_revenue", path)


def test_reviews_one_microsecond_apart_are_two(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = dt.datetime(2024, 1, 1, 12, 0, 0, 1)
    rows = [("r", 1, 5, None, None, at.date(), t) for t in (at, at, at + dt.timedelta(microseconds=1))]
    schema = Warehouse(spark, data_dir("sf0.001")).fact_reviews.schema
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/fact_reviews.parquet")
    assert [r.reviews for r in streaming_review_scores(spark, root).collect()] == [2]


def test_orders_of_one_very_active_customer_are_split(spark):
    n = 400_000
    rows = spark.range(n).select(
        F.col("id").alias("order_id"),
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).cast("long").alias("customer_key"),
        F.lit("2024-01-01").cast("timestamp_ntz").alias("order_purchase_timestamp"),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        result = customers.cohort_order_offsets(Warehouse(spark, tables={"fact_orders": rows.repartition(16)}))
        assert len(result.toArrow()) == n
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
