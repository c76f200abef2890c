"""Streaming views of the warehouse: daily revenue, late deliveries by state, review scores.

Sources are read as file streams in stored order.  No watermark is set: rows may arrive long
after later ones and must still count, so aggregation state is kept for every group (days,
state-months) - a state that grows with the number of groups, not with the number of rows.
Each job runs with an ``availableNow`` trigger and returns the current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.expressions import DELIVERED, month_start
from martlens.operators.lineage import reliable_checkpoint
from martlens.sources.warehouse import Warehouse, analysis, declared_schema, table_path
from martlens.streaming.upsert import current_rows, run_to_completion, stream_folder


def _stream(wh: Warehouse, table: str) -> DataFrame:
    """The table as a file stream: its folder of part files, or a single file in its folder."""
    path = table_path(wh.root, table)
    reader = wh.spark.readStream.schema(declared_schema(table))
    jvm = wh.spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(wh.spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())


@analysis
def streaming_daily_revenue(wh: Warehouse) -> DataFrame:
    """Daily delivered orders and revenue, kept current as orders stream in."""
    # Items are static: summed once per order and materialised before the stream starts, so
    # each micro-batch joins one stored row per order instead of re-aggregating every item.
    per_order = reliable_checkpoint(wh.fact_order_items.groupBy("order_id").agg(F.sum("price").alias("revenue")))
    orders = _stream(wh, "fact_orders").where(F.col("order_status") == DELIVERED)
    daily = (
        orders.join(per_order, "order_id")
        .groupBy(F.to_date("order_purchase_timestamp").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    )
    folder = stream_folder(wh.spark, "daily_revenue", table_path(wh.root, "fact_orders"))
    run_to_completion(daily, folder, ["order_date"])
    rows = current_rows(wh.spark, folder, "order_date date, orders bigint, revenue decimal(32,2)")
    return rows.select("order_date", "orders", F.col("revenue").cast("decimal(22,2)").alias("revenue"))


@analysis
def streaming_late_deliveries_by_state(wh: Warehouse) -> DataFrame:
    """Delivered, late and unknown-lateness orders per customer state and month, kept current."""
    customers = wh.dim_customers.select("customer_key", "customer_state")
    orders = _stream(wh, "fact_orders").where(F.col("order_status") == DELIVERED)
    flag = F.col("flag_delivered_after_estimated")
    counts = (
        orders.join(customers, "customer_key")
        .groupBy("customer_state", month_start("order_purchase_timestamp").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count_if(flag == 1).alias("late_orders"),
            F.count_if(flag.isNull()).alias("unknown_orders"),
        )
    )
    folder = stream_folder(wh.spark, "late_deliveries_by_state", table_path(wh.root, "fact_orders"))
    run_to_completion(counts, folder, ["customer_state", "month_start"])
    return current_rows(
        wh.spark,
        folder,
        "customer_state string, month_start date, delivered_orders bigint, late_orders bigint, unknown_orders bigint",
    )


@analysis
def streaming_review_scores(wh: Warehouse) -> DataFrame:
    """Daily review count, mean score and low-score share, each repeated row counted once."""
    reviews = _stream(wh, "fact_reviews")
    cols = reviews.columns
    # A 256-bit digest of the whole row stands in for the row in the de-duplication state.
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}), 256)
    unique = reviews.withColumn("_row", digest).dropDuplicates(["_row"])
    daily = unique.groupBy("creation_date").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("score").alias("score_sum"),
        F.count_if(F.col("score") <= 2).alias("low_reviews"),
    )
    folder = stream_folder(wh.spark, "review_scores", table_path(wh.root, "fact_reviews"))
    run_to_completion(daily, folder, ["creation_date"])
    rows = current_rows(
        wh.spark,
        folder,
        "creation_date date, reviews bigint, score_sum bigint, low_reviews bigint",
    )
    return rows.select(
        "creation_date",
        "reviews",
        (F.col("score_sum") / F.col("reviews")).alias("mean_score"),
        (F.col("low_reviews") / F.col("reviews")).alias("low_share"),
    )
