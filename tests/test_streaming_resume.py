"""A stream stopped and started again over a growing folder counts every row exactly once."""

import tempfile

from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_dir
from martlens.streaming.jobs import streaming_daily_revenue, streaming_review_scores
from martlens.sources.warehouse import TABLES, Warehouse


def test_resume_after_new_files_arrive(spark):
    src = Warehouse(spark, data_dir("odd"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in TABLES:
        if t not in ("fact_orders", "fact_reviews"):
            src.table(t).write.parquet(f"{root}/{t}.parquet")
    orders, reviews = src.fact_orders, src.fact_reviews
    # First delivery of files: orders with even ids and the first half of the reviews.
    orders.where(F.col("order_id") % 2 == 0).write.parquet(f"{root}/fact_orders.parquet")
    reviews.where(F.col("order_id") % 2 == 0).write.parquet(f"{root}/fact_reviews.parquet")
    streaming_daily_revenue(spark, root).collect()
    streaming_review_scores(spark, root).collect()
    # Later files, including rows repeated from the first delivery.
    orders.where(F.col("order_id") % 2 == 1).write.mode("append").parquet(f"{root}/fact_orders.parquet")
    reviews.where(F.col("order_id") % 2 == 1).unionByName(reviews.limit(5)).write.mode("append").parquet(
        f"{root}/fact_reviews.parquet"
    )
    daily = streaming_daily_revenue(spark, root).collect()
    scores = streaming_review_scores(spark, root).collect()

    delivered = orders.where(F.col("order_status") == "delivered")
    expected_daily = (
        delivered.join(src.fact_order_items, "order_id")
        .groupBy(F.to_date("order_purchase_timestamp").alias("order_date"))
        .agg(F.count_distinct("order_id").alias("orders"), F.sum("price").cast("decimal(22,2)").alias("revenue"))
    )
    assert_same_rows(daily, expected_daily.collect())
    unique = reviews.distinct()
    expected_scores = unique.groupBy("creation_date").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("score").alias("mean_score"),
        (F.count_if(F.col("score") <= 2) / F.count(F.lit(1))).alias("low_share"),
    )
    assert_same_rows(scores, expected_scores.collect())
