"""Delivery performance and its relation to review scores.

Lateness is read from two stored order columns: ``diff_hours_delivered_to_estimated``
(minus the whole hours a delivery came after its estimate, so negative means late) and
``flag_delivered_after_estimated`` (0/1).  Review scores are averaged per order before any
join, so a review never multiplies item rows unless an analysis asks for that weighting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from martlens.functions.expressions import (
    DELIVERED,
    days_late,
    fractional_days,
    fractional_days_late,
    int_div,
    pct_half_up,
    share_pct,
)
from martlens.operators.lineage import reliable_checkpoint
from martlens.operators.ranking import global_row_number
from martlens.plans.common import (
    delivered_item_rows,
    delivered_orders,
    money,
    order_scores,
)
from martlens.sources.warehouse import Warehouse, analysis

LATE_FLAG = "flag_delivered_after_estimated"
DIFF_HOURS = "diff_hours_delivered_to_estimated"


def delay_bucket(days: Column, extended: bool = False) -> Column:
    """Whole-day delay buckets; over 14 days and unknown are NULL unless ``extended``."""
    b = (
        F.when(days <= 0, "On time")
        .when(days <= 1, "minor delay")
        .when(days <= 3, "small")
        .when(days <= 7, "medium")
        .when(days <= 14, "high")
    )
    if extended:
        b = b.when(days > 14, "severe").otherwise("unknown")
    return b


# --- late deliveries by seller state -------------------------------------------------


def _seller_state_rows(wh: Warehouse) -> DataFrame:
    rows = delivered_item_rows(wh, order_cols=(LATE_FLAG,), item_cols=("seller_key",))
    return rows.join(wh.dim_sellers.select("seller_key", "seller_state"), "seller_key")


@analysis
def late_deliveries_by_seller_state(wh: Warehouse) -> DataFrame:
    """Orders, late item rows and their percentage of all item rows per seller state."""
    per = _seller_state_rows(wh).groupBy("seller_state").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(LATE_FLAG).alias("total_late_deliveries"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return per.select(
        "seller_state",
        "total_orders",
        F.col("total_late_deliveries").cast("long").alias("total_late_deliveries"),
        pct_half_up(F.col("total_late_deliveries"), F.col("_rows")).alias("late_pct"),
    )


@analysis
def late_orders_by_seller_state(wh: Warehouse) -> DataFrame:
    """Orders, late orders and late percentage per seller state, each order once per state."""
    per = (
        _seller_state_rows(wh)
        .select("seller_state", "order_id", LATE_FLAG)
        .distinct()
        .groupBy("seller_state")
        .agg(F.count_distinct("order_id").alias("total_orders"), F.sum(LATE_FLAG).alias("total_late_deliveries"))
    )
    return per.select(
        "seller_state",
        "total_orders",
        F.col("total_late_deliveries").cast("long").alias("total_late_deliveries"),
        pct_half_up(F.col("total_late_deliveries"), F.col("total_orders")).alias("late_pct"),
    )


# --- scores against delay ------------------------------------------------------------


@analysis
def review_score_by_delay(wh: Warehouse) -> DataFrame:
    """Truncated mean order score per delay bucket, weighted by item rows (reference arithmetic)."""
    scores = order_scores(wh).select(
        "order_id", int_div(F.col("score_sum"), F.col("review_rows")).alias("int_score")
    )
    item_rows = wh.fact_order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_items"))
    rows = (
        delivered_orders(wh, "order_id", DIFF_HOURS)
        .join(item_rows, "order_id")
        .join(scores, "order_id")
        .withColumn("category_days_late", delay_bucket(days_late(DIFF_HOURS)))
    )
    per = rows.groupBy("category_days_late").agg(
        F.sum(F.col("int_score") * F.col("_items")).alias("_s"), F.sum("_items").alias("_n")
    )
    return per.select("category_days_late", int_div(F.col("_s"), F.col("_n")).cast("int").alias("review_score"))


@analysis
def order_score_by_delay(wh: Warehouse) -> DataFrame:
    """Mean fractional order score per delay bucket, one vote per order, with severe and unknown."""
    rows = delivered_orders(wh, "order_id", DIFF_HOURS).join(
        order_scores(wh).select("order_id", "order_score"), "order_id"
    )
    return (
        rows.withColumn("category_days_late", delay_bucket(days_late(DIFF_HOURS), extended=True))
        .groupBy("category_days_late")
        .agg(F.count(F.lit(1)).alias("orders"), F.avg("order_score").alias("review_score"))
    )


@analysis
def days_late_range(wh: Warehouse) -> DataFrame:
    """Largest and smallest whole days late over delivered, reviewed orders that have items."""
    rows = (
        delivered_orders(wh, "order_id", DIFF_HOURS)
        .join(wh.fact_order_items.select("order_id"), "order_id", "left_semi")
        .join(wh.fact_reviews.select("order_id"), "order_id", "left_semi")
        .select(days_late(DIFF_HOURS).alias("d"))
    )
    return rows.agg(F.max("d").alias("max_days_late"), F.min("d").alias("min_days_late"))


def _delay_points(wh: Warehouse) -> DataFrame:
    """One point per delivered, reviewed order with known lateness: x days late, y score."""
    return (
        delivered_orders(wh, "order_id", DIFF_HOURS)
        .where(F.col(DIFF_HOURS).isNotNull())
        .join(order_scores(wh).select("order_id", "order_score"), "order_id")
        .select(fractional_days_late(DIFF_HOURS).alias("x"), F.col("order_score").alias("y"))
    )


@analysis
def delay_score_correlation(wh: Warehouse) -> DataFrame:
    """Pearson correlation of days late and order score, and the score change per day late."""
    p = _delay_points(wh)
    return p.agg(
        F.count(F.lit(1)).alias("orders"),
        F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y")).alias("pearson_r"),
        F.try_divide(F.covar_samp("x", "y"), F.var_samp("x")).alias("points_per_day"),
    ).select(
        "orders",
        F.when(F.col("orders") >= 2, F.col("pearson_r")).alias("pearson_r"),
        F.when(F.col("orders") >= 2, F.col("points_per_day")).alias("points_per_day"),
    )


@analysis
def delay_score_gap(wh: Warehouse, days: float = 7.0) -> DataFrame:
    """Mean score of orders more than ``days`` late against all other delivered reviewed orders."""
    p = _delay_points(wh)
    delayed = F.col("x") > days
    return p.agg(
        F.count_if(delayed).alias("delayed_orders"),
        F.avg(F.when(delayed, F.col("y"))).alias("delayed_score"),
        F.count_if(~delayed).alias("other_orders"),
        F.avg(F.when(~delayed, F.col("y"))).alias("other_score"),
    ).withColumn("score_gap", F.col("delayed_score") - F.col("other_score"))


# --- delivery time -------------------------------------------------------------------


def _timed(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "delivery_days", fractional_days("order_purchase_timestamp", "delivered_timestamp")
    ).withColumn("promised_days", fractional_days("order_purchase_timestamp", "estimated_timestamp"))


_TIMES = ("order_purchase_timestamp", "delivered_timestamp", "estimated_timestamp")


def _seller_deliveries(wh: Warehouse) -> DataFrame:
    """Delivered orders with their times, once per seller and order."""
    rows = delivered_item_rows(wh, order_cols=_TIMES, item_cols=("seller_key",)).where(F.col("delivered_timestamp").isNotNull())
    return _timed(rows.select("seller_key", "order_id", *_TIMES).distinct())


@analysis
def delivery_time_by_seller(wh: Warehouse) -> DataFrame:
    """Actual against promised delivery days per seller, once per seller and order."""
    return (
        _seller_deliveries(wh)
        .groupBy("seller_key")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            F.avg("promised_days").alias("avg_promised_days"),
            share_pct(F.count_if(F.col("delivered_timestamp") > F.col("estimated_timestamp")), F.count(F.lit(1))).alias(
                "late_pct"
            ),
        )
    )


@analysis
def seller_service_ranking(wh: Warehouse) -> DataFrame:
    """Sellers from slowest to fastest delivery, fair to those with few orders.

    A seller's mean is drawn towards the mean of all deliveries, the more the fewer orders it has.  How strongly
    follows from the data: from the spread of delivery days within sellers and between them.
    """
    sellers = reliable_checkpoint(
        _seller_deliveries(wh)
        .groupBy("seller_key")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            (F.var_pop("delivery_days") * F.count(F.lit(1))).alias("_spread"),
        )
    )
    n, a = F.col("orders"), F.col("avg_delivery_days")
    total = sellers.agg(
        F.sum(n).alias("n"), F.count(n).alias("k"), F.sum(n * a).alias("days"), F.sum("_spread").alias("spread"),
        F.sum(n * n).alias("squares"), F.sum(n * a * a).alias("days_squared"),
    ).first()
    count = total["n"] or 0
    mean = total["days"] / count if count else 0.0
    fair = F.lit(mean)
    if count > total["k"] > 1:
        within = total["spread"] / (count - total["k"])
        apart = total["days_squared"] - count * mean**2
        between = (apart - (total["k"] - 1) * within) / (count - total["squares"] / count)
        if between > 0:
            fair = (n * between * a + within * mean) / (n * between + within)
    rated = sellers.select("seller_key", "orders", "avg_delivery_days", fair.alias("fair_delivery_days"))
    ranked = global_row_number(rated, [F.desc("fair_delivery_days"), F.col("seller_key")], "service_rank")
    return ranked.select("service_rank", *rated.columns)


@analysis
def delivery_time_by_region(wh: Warehouse) -> DataFrame:
    """Delivery days per destination region against the order-weighted overall mean."""
    orders = (
        delivered_orders(wh, "order_id", "customer_key", *_TIMES)
        .where(F.col("delivered_timestamp").isNotNull() & F.col("customer_key").isNotNull())
        .join(wh.dim_customers.select("customer_key", "customer_region"), "customer_key")
    )
    per = (
        _timed(orders)
        .groupBy("customer_region")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("delivery_days").alias("_sd"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            F.avg("promised_days").alias("avg_promised_days"),
        )
    )
    overall = F.sum("_sd").over(W.partitionBy()) / F.sum("orders").over(W.partitionBy())
    return per.select(
        "customer_region",
        "orders",
        "avg_delivery_days",
        "avg_promised_days",
        (100.0 * (F.try_divide(F.col("avg_delivery_days"), overall) - 1)).alias("pct_vs_overall"),
    )


@analysis
def state_delivery_satisfaction(wh: Warehouse) -> DataFrame:
    """Per customer state: delivered orders, delivery days, late share and mean order score."""
    orders = (
        delivered_orders(wh, "order_id", "customer_key", LATE_FLAG, *_TIMES)
        .where(F.col("customer_key").isNotNull())
        .join(wh.dim_customers.select("customer_key", "customer_state"), "customer_key")
        .join(order_scores(wh).select("order_id", "order_score"), "order_id", "left")
    )
    return (
        _timed(orders)
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            share_pct(F.count_if(F.col(LATE_FLAG) == 1), F.count(LATE_FLAG)).alias("late_pct"),
            F.avg("order_score").alias("avg_score"),
        )
    )


@analysis
def seller_customer_state_flows(wh: Warehouse) -> DataFrame:
    """Delivered orders, revenue and delivery days per route from seller state to customer state."""
    rows = (
        delivered_item_rows(wh, order_cols=("customer_key", *_TIMES), item_cols=("seller_key", "price"))
        .where(F.col("customer_key").isNotNull())
        .join(wh.dim_sellers.select("seller_key", "seller_state"), "seller_key")
        .join(wh.dim_customers.select("customer_key", "customer_state"), "customer_key")
    )
    per_order = _timed(
        rows.groupBy("seller_state", "customer_state", "order_id", *_TIMES).agg(F.sum("price").alias("revenue"))
    )
    return per_order.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        money(F.sum("revenue")).alias("revenue"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )


@analysis
def overdue_order_worklist(wh: Warehouse) -> DataFrame:
    """Open orders past their promised date as of the latest purchase, most valuable first."""
    latest = wh.fact_orders.select(F.max("order_purchase_timestamp")).scalar()
    overdue = wh.fact_orders.where(
        F.col("delivered_timestamp").isNull()
        & ~F.col("order_status").isin("delivered", "canceled", "unavailable")
        & (F.col("estimated_timestamp") < latest)
    )
    units = wh.fact_order_items.select("order_id", "order_item_id", "price").dropDuplicates(["order_id", "order_item_id"])
    value = units.groupBy("order_id").agg(F.sum("price").alias("_value"))
    rows = overdue.join(value, "order_id", "left").select(
        "order_id",
        "customer_key",
        "order_status",
        "estimated_timestamp",
        F.floor(fractional_days("estimated_timestamp", latest)).cast("int").alias("days_overdue"),
        F.coalesce("_value", F.lit(0)).cast("decimal(22,2)").alias("order_value"),
    )
    ranked = global_row_number(rows, [F.desc("order_value"), F.asc("estimated_timestamp"), F.asc("order_id")], "priority")
    return ranked.select("priority", *rows.columns)


# --- what was known about a seller ---------------------------------------------------


@analysis
def seller_history_at_purchase(wh: Warehouse) -> DataFrame:
    """Each order's sellers with their late share as known when the order was placed.

    Only deliveries completed before the purchase count, so later events never change a row.  A seller's history is
    added up per day first; within a day, purchases and deliveries are put in order of time.  A seller with
    very many orders is thereby spread over as many tasks as there are days.
    """
    sold = wh.fact_order_items.select("order_id", "seller_key").distinct()
    orders = wh.fact_orders.select(
        "order_id",
        "order_purchase_timestamp",
        F.when(F.col("order_status") == DELIVERED, F.col("delivered_timestamp")).alias("_delivered"),
        (F.col("delivered_timestamp") > F.col("estimated_timestamp")).cast("long").alias("_late"),
    )
    pairs = reliable_checkpoint(sold.join(orders, "order_id"))
    purchases = pairs.select(
        "seller_key", F.col("order_purchase_timestamp").alias("_at"), "order_id", F.lit(0).alias("_n"), F.lit(0).cast("long").alias("_late")
    )
    deliveries = pairs.where(F.col("_delivered").isNotNull()).select(
        "seller_key", F.col("_delivered").alias("_at"), F.lit(None).cast("long").alias("order_id"), F.lit(1).alias("_n"), "_late"
    )
    events = purchases.unionByName(deliveries).withColumn("_day", F.to_date("_at"))
    # Purchases stand before deliveries of the same moment, which were not known yet.
    until_now = W.partitionBy("seller_key", "_day").orderBy("_at", "_n").rowsBetween(W.unboundedPreceding, W.currentRow)
    today = events.withColumn("_today", F.sum("_n").over(until_now)).withColumn("_late_today", F.sum("_late").over(until_now))
    days = events.groupBy("seller_key", "_day").agg(F.sum("_n").alias("_n"), F.sum("_late").alias("_late"))
    before = W.partitionBy("seller_key").orderBy("_day").rowsBetween(W.unboundedPreceding, -1)
    days = days.select(
        "seller_key", "_day", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_n", "_late"))
    )
    past, late = F.col("_today") + F.col("_n_before"), F.col("_late_today") + F.col("_late_before")
    return today.where(F.col("order_id").isNotNull()).join(days, ["seller_key", "_day"]).select(
        "order_id",
        "seller_key",
        F.col("_at").alias("order_purchase_timestamp"),
        past.alias("past_deliveries"),
        late.alias("past_late"),
        F.when(past > 0, 100.0 * late / past).alias("past_late_pct"),
    )


# --- what to promise -----------------------------------------------------------------

# Routes from the finest to the coarsest; an order gets the finest with enough earlier deliveries.
ROUTES = (("customer_state", "seller_state"), ("customer_region", "seller_state"), ("customer_state",), ("seller_state",))


@analysis
def delivery_date_promise(
    wh: Warehouse, learn_until: dt.date = dt.date(2024, 7, 1), share: float = 0.9, min_orders: int = 200
) -> DataFrame:
    """Days to promise for each order from ``learn_until`` on, so that ``share`` of them arrive in time.

    Learned from the delivery days of earlier orders on the same route.  A route needs ``min_orders`` of them, else a
    coarser one counts, and at last all orders.  An order with several sellers gets the longest of their promises.
    Without any earlier delivery the promise is NULL.
    """
    sellers = wh.dim_sellers.select("seller_key", "seller_state")
    origins = wh.fact_order_items.select("order_id", "seller_key").join(sellers, "seller_key").select("order_id", "seller_state").distinct()
    homes = wh.dim_customers.select("customer_key", "customer_state", "customer_region")
    start = F.lit(learn_until).cast("timestamp_ntz")

    def with_places(orders: DataFrame) -> DataFrame:
        return orders.join(origins, "order_id", "left").join(homes, "customer_key", "left")

    earlier = delivered_orders(wh).where((F.col("order_purchase_timestamp") < start) & F.col("delivered_timestamp").isNotNull()).select(
        "order_id", "customer_key", F.greatest(fractional_days("order_purchase_timestamp", "delivered_timestamp"), F.lit(0.0)).alias("days")
    )
    covering = F.percentile_approx("days", share, 10_000)
    learned = reliable_checkpoint(with_places(earlier))
    promised = with_places(wh.fact_orders.where(F.col("order_purchase_timestamp") >= start).select("order_id", "customer_key"))
    for level, route in enumerate(ROUTES):
        known = learned.groupBy(*route).agg(covering.alias(f"_{level}"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_orders)
        promised = promised.join(known.drop("_n"), list(route), "left")
    overall = earlier.select(covering).scalar()
    days = F.coalesce(*(F.col(f"_{level}") for level in range(len(ROUTES))), overall)
    return promised.groupBy("order_id").agg(F.max(days).alias("promised_days"))
