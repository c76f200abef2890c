"""Revenue by place and time: states, cities, months, days, weeks and growth.

Revenue is the sum of item price over delivered orders.  Grouping keys here are properties
of the order (its customer's state, its purchase time), so items are first summed per order
and only order-grain rows are joined and shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from martlens.functions.expressions import DELIVERED, month_start, share_pct
from martlens.plans.common import (
    delivered_order_revenue,
    delivered_orders,
    money,
    month_range,
    months_between_cols,
    order_item_totals,
)
from martlens.sources.warehouse import Warehouse, analysis

# --- revenue by customer place -------------------------------------------------------


def _revenue_by_customer_place(wh: Warehouse, keys: list[str]) -> DataFrame:
    orders = delivered_order_revenue(wh, "customer_key").where(F.col("customer_key").isNotNull())
    placed = orders.join(wh.dim_customers.select("customer_key", *keys), "customer_key")
    grouped = placed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("no_of_orders"), F.sum("revenue").alias("revenue")
    )
    # The grouped result has one row per place (tens to thousands): a grand-total window is cheap.
    return grouped.select(
        *keys,
        F.col("no_of_orders"),
        money("revenue").alias("revenue"),
        share_pct(F.col("revenue"), F.sum("revenue").over(W.partitionBy())).alias("pct_revenue"),
    )


@analysis
def sales_by_state(wh: Warehouse) -> DataFrame:
    """Delivered orders and revenue per customer state with the unrounded revenue share."""
    return _revenue_by_customer_place(wh, ["customer_state"]).orderBy(
        F.desc("revenue"), F.asc_nulls_last("customer_state")
    )


@analysis
def sales_by_city(wh: Warehouse) -> DataFrame:
    """Delivered orders and revenue per customer state and city (cities compared as stored)."""
    return _revenue_by_customer_place(wh, ["customer_state", "customer_city"])


# --- monthly revenue and growth ------------------------------------------------------


def _monthly_revenue(wh: Warehouse) -> DataFrame:
    """(month_start, orders, revenue) for months with delivered revenue."""
    return (
        delivered_order_revenue(wh, "order_purchase_timestamp")
        .groupBy(month_start("order_purchase_timestamp").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    )


def _growth(cur, prev):
    return F.try_divide((cur - prev).cast("double"), prev.cast("double"))


@analysis
def monthly_revenue_growth(wh: Warehouse) -> DataFrame:
    """Revenue per month with sales and its growth fraction over the previous month with sales."""
    by_month = W.orderBy("month_start")  # one row per month: a single small partition
    m = _monthly_revenue(wh)
    prev = F.lag("revenue").over(by_month)
    return m.select(
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        money("revenue").alias("revenue"),
        money(prev).alias("previous_month_revenue"),
        _growth(F.col("revenue"), prev).alias("pct_growth_from_previous_month"),
    )


@analysis
def average_revenue_growth(wh: Warehouse) -> DataFrame:
    """Plain mean of the month-over-month growth fractions (months without sales skipped)."""
    return monthly_revenue_growth(wh).agg(F.avg("pct_growth_from_previous_month").alias("growth_rate"))


@analysis
def calendar_revenue_growth(wh: Warehouse) -> DataFrame:
    """Growth over every calendar month between the first and last month with revenue."""
    m = _monthly_revenue(wh)
    bounds = m.select(F.struct(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    series = wh.spark.range(1).select(F.explode(months_between_cols(lo, hi)).alias("month_start"))
    full = series.join(m, "month_start", "left").select(
        "month_start", F.coalesce("revenue", F.lit(0).cast("decimal(32,2)")).alias("revenue")
    )
    prev = F.lag("revenue").over(W.orderBy("month_start"))
    return full.select(
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        money("revenue").alias("revenue"),
        money(prev).alias("previous_month_revenue"),
        _growth(F.col("revenue"), prev).alias("pct_growth_from_previous_month"),
    )


@analysis
def monthly_sales_series(wh: Warehouse) -> DataFrame:
    """Gap-free monthly delivered orders and revenue over the whole purchase-date range."""
    lo, hi = month_range(wh.fact_orders, "order_purchase_timestamp")
    months = wh.spark.range(1).select(F.explode(months_between_cols(lo, hi)).alias("month_start"))
    return months.join(_monthly_revenue(wh), "month_start", "left").select(
        "month_start",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        money(F.coalesce("revenue", F.lit(0))).alias("revenue"),
    )


@analysis
def monthly_seasonality(wh: Warehouse) -> DataFrame:
    """Seasonal index per month of the year: its mean over the mean of all months in range."""
    s = monthly_sales_series(wh).withColumn("month", F.month("month_start"))
    per = s.groupBy("month").agg(
        F.avg(F.col("orders").cast("double")).alias("avg_orders"),
        F.avg(F.col("revenue").cast("double")).alias("avg_revenue"),
        F.sum("orders").alias("_so"),
        F.sum(F.col("revenue").cast("double")).alias("_sr"),
        F.count(F.lit(1)).alias("_n"),
    )
    everything = W.partitionBy()  # at most twelve rows
    mean_orders = F.sum("_so").over(everything) / F.sum("_n").over(everything)
    mean_revenue = F.sum("_sr").over(everything) / F.sum("_n").over(everything)
    return per.select(
        "month",
        "avg_orders",
        "avg_revenue",
        F.try_divide(F.col("avg_orders"), mean_orders).alias("orders_index"),
        F.try_divide(F.col("avg_revenue"), mean_revenue).alias("revenue_index"),
    )


# --- daily, weekly and hourly views --------------------------------------------------


@analysis
def daily_sales(wh: Warehouse) -> DataFrame:
    """Every calendar day in range with all orders, delivered orders and delivered revenue."""
    orders = wh.fact_orders.select(
        "order_id", "order_status", F.to_date("order_purchase_timestamp").alias("order_date")
    )
    bounds = orders.select(F.struct(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))).scalar()
    days = wh.spark.range(1).select(F.explode(F.sequence(bounds["lo"], bounds["hi"])).alias("order_date"))
    per_order = orders.join(order_item_totals(wh).select("order_id", "revenue"), "order_id", "left")
    is_delivered = F.col("order_status") == DELIVERED
    per_day = per_order.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_delivered).alias("delivered_orders"),
        F.sum(F.when(is_delivered, F.col("revenue"))).alias("revenue"),
    )
    return days.join(per_day, "order_date", "left").select(
        "order_date",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("delivered_orders", F.lit(0)).cast("long").alias("delivered_orders"),
        money(F.coalesce("revenue", F.lit(0))).alias("revenue"),
    )


@analysis
def sales_by_weekday_hour(wh: Warehouse) -> DataFrame:
    """Delivered orders and revenue in each of the 168 weekday-by-hour cells (Monday = 1)."""
    orders = delivered_order_revenue(wh, "order_purchase_timestamp").select(
        (F.weekday("order_purchase_timestamp") + 1).alias("weekday"),
        F.hour("order_purchase_timestamp").alias("hour"),
        "revenue",
    )
    per_cell = orders.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    cells = wh.spark.range(7 * 24).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    return cells.join(per_cell, ["weekday", "hour"], "left").select(
        "weekday",
        "hour",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        money(F.coalesce("revenue", F.lit(0))).alias("revenue"),
    )


def _week_start(ts):
    d = F.to_date(ts)
    return F.date_sub(d, F.weekday(d))


@analysis
def weekly_sales_peaks(wh: Warehouse, factor: float = 2.0) -> DataFrame:
    """Monday-based weeks of delivered orders against the mean week starting in the same month."""
    orders = delivered_order_revenue(wh, "order_purchase_timestamp").withColumn(
        "week_start", _week_start("order_purchase_timestamp")
    )
    per_week = orders.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    bounds = per_week.select(F.struct(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    weeks = wh.spark.range(1).select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    full = weeks.join(per_week, "week_start", "left").select(
        "week_start",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        money(F.coalesce("revenue", F.lit(0))).alias("revenue"),
    )
    month_mean = F.avg("orders").over(W.partitionBy(F.trunc("week_start", "MM")))
    ratio = F.try_divide(F.col("orders").cast("double"), month_mean)
    return full.select(
        "week_start",
        "orders",
        "revenue",
        ratio.alias("ratio_to_month_avg"),
        F.coalesce(ratio >= factor, F.lit(False)).alias("is_peak"),
    )


@analysis
def order_status_funnel(wh: Warehouse) -> DataFrame:
    """Orders per purchase month and status with the status's unrounded share of the month."""
    per = wh.fact_orders.groupBy(
        month_start("order_purchase_timestamp").alias("month_start"), "order_status"
    ).agg(F.count("order_id").alias("orders"))
    return per.select(
        "month_start",
        "order_status",
        "orders",
        share_pct(F.col("orders"), F.sum("orders").over(W.partitionBy("month_start"))).alias("month_pct"),
    )


# --- payments ------------------------------------------------------------------------


@analysis
def payment_type_mix(wh: Warehouse) -> DataFrame:
    """Payment rows, orders, value and share of value per payment type (rows as stored)."""
    per = wh.fact_payments.groupBy("type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("value").alias("total_value"),
        F.avg(F.col("installments").cast("double")).alias("avg_installments"),
    )
    return per.select(
        "type",
        "payment_rows",
        "orders",
        money("total_value").alias("total_value"),
        share_pct(F.col("total_value"), F.sum("total_value").over(W.partitionBy())).alias("value_pct"),
        "avg_installments",
    )


@analysis
def payment_order_reconciliation(wh: Warehouse) -> DataFrame:
    """Orders whose payments differ from their items' price plus freight."""
    items = wh.fact_order_items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("items_total")
    )
    paid = wh.fact_payments.groupBy("order_id").agg(F.sum("value").alias("paid_total"))
    both = items.join(paid, "order_id", "full_outer").select(
        "order_id",
        money(F.coalesce("items_total", F.lit(0))).alias("items_total"),
        money(F.coalesce("paid_total", F.lit(0))).alias("paid_total"),
    )
    return both.where(F.col("items_total") != F.col("paid_total")).select(
        "order_id",
        "items_total",
        "paid_total",
        (F.col("paid_total") - F.col("items_total")).cast("decimal(23,2)").alias("difference"),
    )
