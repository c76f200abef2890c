"""One-pass approximate statistics for very large data: quantiles and distinct counts.

``percentile_approx`` keeps a mergeable quantile summary per group and ``hll_sketch_agg``
a HyperLogLog sketch, so each group's state stays small however many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.expressions import month_start
from martlens.plans.common import delivered_order_revenue
from martlens.sources.warehouse import Warehouse, analysis

# Percentile levels reported for order values.
LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


@analysis
def approx_order_value_quantiles(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of delivered order value per customer state."""
    orders = delivered_order_revenue(wh, "customer_key")
    customers = wh.dim_customers.select("customer_key", "customer_state").withColumn("_known", F.lit(True))
    placed = orders.join(customers, "customer_key", "left").select(
        F.when(F.col("_known"), F.col("customer_state")).otherwise(F.lit("UNKNOWN")).alias("customer_state"),
        F.col("revenue").cast("double").alias("value"),
    )
    per = placed.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("value", list(LEVELS), accuracy).alias("_q"),
    )
    levels = F.array(*[F.lit(p) for p in LEVELS])
    return per.select(
        "customer_state", "orders", F.explode(F.arrays_zip(levels.alias("p"), F.col("_q").alias("value"))).alias("z")
    ).select("customer_state", F.col("z.p").alias("p"), "orders", F.col("z.value").alias("value"))


@analysis
def approx_distinct_buyers_by_month(wh: Warehouse, lg_k: int = 16) -> DataFrame:
    """Exact orders and approximate distinct buyers and products per purchase month.

    Uses HyperLogLog sketches with 2^lg_k buckets (relative standard error about
    1.04 / 2^(lg_k/2), 0.4% at the default); the sketches are small and mergeable, so
    partial sketches combine across partitions before the shuffle.
    """
    orders = wh.fact_orders.select(
        "order_id", "customer_key", month_start("order_purchase_timestamp").alias("month_start")
    )
    per_orders = orders.groupBy("month_start").agg(
        F.count_distinct("order_id").alias("orders"), F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", lg_k)).alias("buyers")
    )
    per_products = (
        orders.select("order_id", "month_start")
        .join(wh.fact_order_items.select("order_id", "product_key"), "order_id")
        .groupBy("month_start")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("product_key", lg_k)).alias("products"))
    )
    return per_orders.join(per_products, "month_start", "left").select(
        "month_start", "orders", "buyers", F.coalesce("products", F.lit(0)).cast("long").alias("products")
    )
