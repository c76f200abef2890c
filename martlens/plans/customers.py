"""Customer behaviour: cohorts, retention, repeat buying, lifetime value, RFM, CAC and churn.

Per-customer facts (first purchase, order count, lifetime value) are computed with grouped
aggregations, which combine partially on the map side, and joined back on the customer key,
where adaptive execution splits a customer that holds a large share of the orders.  Global
rankings (tiles) use the distributed ranking operator instead of a one-partition window, and
"previous order of the same customer" is found by joining a global rank to itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from martlens.functions.expressions import (
    month_diff,
    month_start,
    pct_half_up,
    quarter_diff,
    quarter_start,
    safe_div,
    share_pct,
)
from martlens.operators.lineage import reliable_checkpoint
from martlens.operators.ranking import global_ntile, global_row_number
from martlens.plans.common import delivered_order_revenue, money, order_scores
from martlens.sources.warehouse import Warehouse, analysis


def customer_orders(wh: Warehouse) -> DataFrame:
    """Orders of any status that name a customer."""
    return wh.fact_orders.select("customer_key", "order_id", "order_purchase_timestamp").where(
        F.col("customer_key").isNotNull()
    )


def first_purchases(wh: Warehouse) -> DataFrame:
    """One row per ordering customer: first_order timestamp and distinct order count."""
    return customer_orders(wh).groupBy("customer_key").agg(
        F.min("order_purchase_timestamp").alias("first_order"),
        F.count_distinct("order_id").alias("order_count"),
    )


def customer_ltv(wh: Warehouse) -> DataFrame:
    """Per customer with delivered items: ltv (price sum), orders, first and last purchase."""
    orders = delivered_order_revenue(wh, "customer_key", "order_purchase_timestamp").where(
        F.col("customer_key").isNotNull()
    )
    return orders.groupBy("customer_key").agg(
        F.sum("revenue").alias("ltv"),
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_purchase_timestamp").alias("first_delivered"),
        F.max("order_purchase_timestamp").alias("last_delivered"),
    )


def latest_purchase_date(wh: Warehouse):
    """The latest purchase date over all orders, as a scalar-subquery column."""
    return wh.fact_orders.select(F.max(F.to_date("order_purchase_timestamp"))).scalar()


# --- cohorts -------------------------------------------------------------------------


def first_order_times(wh: Warehouse) -> DataFrame:
    """customer_key and first_order, stored: Spark splits a very active customer's orders only in a
    join whose other side is not itself grouped by the join key."""
    return reliable_checkpoint(
        customer_orders(wh).groupBy("customer_key").agg(F.min("order_purchase_timestamp").alias("first_order"))
    )


@analysis
def cohort_order_offsets(wh: Warehouse) -> DataFrame:
    """Each customer's order with their first purchase time and calendar months since it."""
    return customer_orders(wh).join(first_order_times(wh), "customer_key").select(
        "customer_key",
        "order_id",
        "order_purchase_timestamp",
        "first_order",
        month_diff("first_order", "order_purchase_timestamp").cast("int").alias("rp"),
    )


def _retention(wh: Warehouse, start_fn, diff_fn, offset_name: str) -> DataFrame:
    # One row per customer and period before anything is joined: few rows, however many orders.
    active = customer_orders(wh).select("customer_key", start_fn("order_purchase_timestamp").alias("_period")).distinct()
    first = active.groupBy("customer_key").agg(F.min("_period").alias("cohort_start"))
    active = active.join(first, "customer_key").select(
        "customer_key", "cohort_start", diff_fn("cohort_start", "_period").cast("int").alias(offset_name)
    )
    cells = active.groupBy("cohort_start", offset_name).agg(F.count(F.lit(1)).alias("active_customers"))
    # Every customer is active at offset 0, so the cohort size is the offset-0 cell.
    size = F.max(F.when(F.col(offset_name) == 0, F.col("active_customers"))).over(W.partitionBy("cohort_start"))
    return cells.select(
        "cohort_start",
        offset_name,
        "active_customers",
        size.alias("cohort_size"),
        share_pct(F.col("active_customers"), size).alias("retention_pct"),
    )


@analysis
def cohort_retention_matrix(wh: Warehouse) -> DataFrame:
    """Share of each monthly first-purchase cohort ordering N calendar months later."""
    return _retention(wh, month_start, month_diff, "months_since")


@analysis
def quarterly_cohort_retention(wh: Warehouse) -> DataFrame:
    """Share of each quarterly first-purchase cohort ordering N calendar quarters later."""
    return _retention(wh, quarter_start, quarter_diff, "quarters_since")


@analysis
def monthly_retention(wh: Warehouse) -> DataFrame:
    """Share of each month's buyers who also buy in the next calendar month."""
    months = customer_orders(wh).select(
        "customer_key", month_start("order_purchase_timestamp").alias("month_start")
    ).distinct()
    nxt = months.select("customer_key", F.add_months("month_start", -1).alias("month_start")).withColumn(
        "_again", F.lit(1)
    )
    per = (
        months.join(nxt, ["customer_key", "month_start"], "left")
        .groupBy("month_start")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.count("_again").alias("_retained"))
    )
    last = months.select(F.max("month_start")).scalar()
    retained = F.when(F.col("month_start") < last, F.col("_retained"))
    return per.select(
        "month_start",
        "active_customers",
        retained.alias("retained_customers"),
        share_pct(retained, F.col("active_customers")).alias("retention_pct"),
    )


@analysis
def cohort_purchase_frequency(wh: Warehouse) -> DataFrame:
    """Customers, repeat customers, repeat rate and orders per customer by monthly cohort."""
    per = first_purchases(wh).groupBy(month_start("first_order").alias("cohort_start")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("order_count") >= 2).alias("repeat_customers"),
        F.sum("order_count").alias("_orders"),
    )
    return per.select(
        "cohort_start",
        "customers",
        "repeat_customers",
        safe_div(F.col("repeat_customers"), F.col("customers")).alias("repeat_rate"),
        safe_div(F.col("_orders"), F.col("customers")).alias("orders_per_customer"),
    )


@analysis
def cohort_revenue_curve(wh: Warehouse) -> DataFrame:
    """Cumulative delivered revenue per cohort customer by months since first purchase."""
    first = first_order_times(wh)
    cohorts = first.groupBy(month_start("first_order").alias("cohort_start")).agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    last_month = wh.fact_orders.select(F.max(month_start("order_purchase_timestamp"))).scalar()
    grid = cohorts.select(
        "cohort_start",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), month_diff("cohort_start", last_month))).alias("months_since"),
    )
    revenue = (
        delivered_order_revenue(wh, "customer_key", "order_purchase_timestamp")
        .where(F.col("customer_key").isNotNull())
        .join(first, "customer_key")
        .groupBy(
            month_start("first_order").alias("cohort_start"),
            month_diff("first_order", "order_purchase_timestamp").alias("months_since"),
        )
        .agg(F.sum("revenue").alias("revenue"))
    )
    curve = grid.join(revenue, ["cohort_start", "months_since"], "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0))
    )
    running = F.sum("revenue").over(
        W.partitionBy("cohort_start").orderBy("months_since").rowsBetween(W.unboundedPreceding, W.currentRow)
    )
    return curve.select(
        "cohort_start",
        F.col("months_since").cast("int").alias("months_since"),
        money("revenue").alias("revenue"),
        safe_div(running, F.col("cohort_size")).alias("cumulative_revenue_per_customer"),
    )


# --- repeat buying -------------------------------------------------------------------


@analysis
def repeat_purchase_rate(wh: Warehouse, min_orders: int = 2) -> DataFrame:
    """Fraction of ordering customers with at least ``min_orders`` distinct orders."""
    return first_purchases(wh).agg(
        safe_div(F.count_if(F.col("order_count") >= min_orders), F.count(F.lit(1))).alias(
            "repeat_purchase_rate"
        )
    )


@analysis
def customer_retention_flags(wh: Warehouse, min_orders: int = 2) -> DataFrame:
    """Each ordering customer's distinct order count and a Y/N repeat-buyer flag."""
    return first_purchases(wh).select(
        "customer_key",
        "order_count",
        F.when(F.col("order_count") >= min_orders, "Y").otherwise("N").alias("retention"),
    )


@analysis
def days_between_orders(wh: Warehouse) -> DataFrame:
    """Distribution of whole days between a customer's consecutive orders."""
    orders = customer_orders(wh).distinct()
    ranked = global_row_number(
        orders, [F.col("customer_key"), F.col("order_purchase_timestamp"), F.col("order_id")], "_r"
    ).select("customer_key", "order_purchase_timestamp", "_r")
    prev = ranked.select(
        F.col("customer_key"),
        (F.col("_r") + 1).alias("_r"),
        F.col("order_purchase_timestamp").alias("_prev_ts"),
    )
    gaps = ranked.join(prev, ["_r", "customer_key"]).select(
        F.datediff(F.to_date("order_purchase_timestamp"), F.to_date("_prev_ts")).alias("gap_days")
    )
    per = gaps.groupBy("gap_days").agg(F.count(F.lit(1)).alias("gaps"))
    upto = F.sum("gaps").over(W.orderBy("gap_days").rowsBetween(W.unboundedPreceding, W.currentRow))
    return per.select(
        "gap_days", "gaps", safe_div(upto, F.sum("gaps").over(W.partitionBy())).alias("cumulative_share")
    )


@analysis
def churn_risk_customers(wh: Warehouse, days: int = 180) -> DataFrame:
    """Customers whose last order is more than ``days`` before the data's last purchase date."""
    ref = latest_purchase_date(wh)
    per = customer_orders(wh).groupBy("customer_key").agg(
        F.max("order_purchase_timestamp").alias("last_order"), F.count_distinct("order_id").alias("orders")
    )
    since = F.datediff(ref, F.to_date("last_order"))
    return per.select(
        "customer_key", "last_order", "orders", since.alias("days_since_last"), (since > days).alias("is_churned")
    )


# --- value ---------------------------------------------------------------------------


@analysis
def ltv_segments(wh: Warehouse, tiles: int = 5) -> DataFrame:
    """Customers in equal-count lifetime-value tiles (1 = highest) with revenue and share."""
    tiled = global_ntile(
        customer_ltv(wh).select("customer_key", "ltv"),
        [F.desc("ltv"), F.asc("customer_key")],
        tiles,
        "customer_segment",
    )
    per = tiled.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count_in_that_segment"), F.sum("ltv").alias("revenue")
    )
    return per.select(
        "customer_segment",
        "customer_count_in_that_segment",
        money("revenue").alias("revenue_per_segment"),
        pct_half_up(F.col("revenue"), F.sum("revenue").over(W.partitionBy()), scale=2).alias("pct_revenue"),
    )


@analysis
def customer_value_tiers(wh: Warehouse) -> DataFrame:
    """Per customer: lifetime revenue, orders, lifespan and a high/medium/low tier by thirds."""
    per = customer_ltv(wh).select(
        "customer_key",
        "ltv",
        "order_count",
        F.datediff(F.to_date("last_delivered"), F.to_date("first_delivered")).alias("lifespan_days"),
    )
    tiled = global_ntile(per, [F.desc("ltv"), F.asc("customer_key")], 3, "_tile")
    return tiled.select(
        "customer_key",
        money("ltv").alias("ltv"),
        "order_count",
        "lifespan_days",
        F.element_at(F.array(F.lit("high"), F.lit("medium"), F.lit("low")), F.col("_tile")).alias("tier"),
    )


@analysis
def customer_rfm_scores(wh: Warehouse) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 of every customer with delivered purchases."""
    ref = latest_purchase_date(wh)
    base = reliable_checkpoint(
        customer_ltv(wh).select(
            "customer_key",
            F.datediff(ref, F.to_date("last_delivered")).alias("recency_days"),
            F.col("order_count").alias("frequency"),
            F.col("ltv").alias("monetary"),
        )
    )
    r = global_ntile(base, [F.desc("recency_days"), F.asc("customer_key")], 5, "r_score")
    f = global_ntile(base.select("customer_key", "frequency"), [F.asc("frequency"), F.asc("customer_key")], 5, "f_score")
    m = global_ntile(base.select("customer_key", "monetary"), [F.asc("monetary"), F.asc("customer_key")], 5, "m_score")
    return (
        r.join(f.select("customer_key", "f_score"), "customer_key")
        .join(m.select("customer_key", "m_score"), "customer_key")
        .select(
            "customer_key",
            "recency_days",
            "frequency",
            money("monetary").alias("monetary"),
            "r_score",
            "f_score",
            "m_score",
        )
    )


# --- acquisition cost ----------------------------------------------------------------


def _monthly_spend(wh: Warehouse) -> DataFrame:
    return wh.marketing_spend.groupBy("month_start").agg(F.sum("spend").alias("spend"))


@analysis
def acquisition_cost(wh: Warehouse) -> DataFrame:
    """Marketing spend per month divided by that month's first-time buyers."""
    new = first_purchases(wh).groupBy(month_start("first_order").alias("month_start")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )
    joined = _monthly_spend(wh).join(new, "month_start", "left").withColumn(
        "new_customers", F.coalesce("new_customers", F.lit(0)).cast("long")
    )
    return joined.select(
        "month_start",
        money("spend").alias("spend"),
        "new_customers",
        safe_div(F.col("spend"), F.col("new_customers")).alias("cac"),
    )


@analysis
def ltv_cac_ratio(wh: Warehouse) -> DataFrame:
    """Each monthly cohort's mean lifetime value against that month's acquisition cost."""
    cohorts = (
        first_purchases(wh)
        .select("customer_key", month_start("first_order").alias("month_start"))
        .join(customer_ltv(wh).select("customer_key", "ltv"), "customer_key", "left")
        .groupBy("month_start")
        .agg(F.count(F.lit(1)).alias("cohort_size"), F.sum(F.coalesce("ltv", F.lit(0))).alias("ltv_sum"))
    )
    joined = _monthly_spend(wh).join(cohorts, "month_start", "left")
    avg_ltv = safe_div(F.col("ltv_sum"), F.col("cohort_size"))
    cac = safe_div(F.col("spend"), F.col("cohort_size"))
    return joined.select(
        "month_start",
        avg_ltv.alias("avg_ltv"),
        cac.alias("cac"),
        F.try_divide(avg_ltv, cac).alias("ltv_cac_ratio"),
    )


@analysis
def first_order_experience_retention(wh: Warehouse, window_days: int = 180) -> DataFrame:
    """Share of customers who buy again within ``window_days``, by how their first order went.

    Only customers whose first order lies at least that long before the latest purchase count.
    """
    orders = customer_orders(wh)
    latest = wh.fact_orders.select(F.max("order_purchase_timestamp")).scalar()
    window = F.expr(f"INTERVAL {window_days} DAYS")
    first = reliable_checkpoint(
        orders.groupBy("customer_key")
        .agg(F.min(F.struct("order_purchase_timestamp", "order_id")).alias("_f"))
        .select("customer_key", F.col("_f.order_purchase_timestamp").alias("first_ts"), F.col("_f.order_id").alias("order_id"))
        .where(F.col("first_ts") <= latest - window)
    )
    again = (
        orders.select("customer_key", "order_purchase_timestamp")
        .join(first.select("customer_key", "first_ts"), "customer_key")
        .where((F.col("order_purchase_timestamp") > F.col("first_ts")) & (F.col("order_purchase_timestamp") <= F.col("first_ts") + window))
        .select("customer_key")
        .distinct()
        .withColumn("_again", F.lit(1))
    )
    late = F.col("flag_delivered_after_estimated")
    score = F.col("order_score")
    return (
        first.join(wh.fact_orders.select("order_id", "flag_delivered_after_estimated"), "order_id")
        .join(order_scores(wh), "order_id", "left")
        .join(again, "customer_key", "left")
        .groupBy(
            F.when(late == 1, "late").when(late.isNull(), "unknown").otherwise("on time").alias("delivery"),
            F.when(score <= 2, "negative").when(score.isNull(), "none").otherwise("other").alias("review"),
        )
        .agg(F.count(F.lit(1)).alias("customers"), F.count("_again").alias("repeat_customers"))
        .withColumn("repeat_pct", share_pct(F.col("repeat_customers"), F.col("customers")))
    )


# --- how long customers stay ---------------------------------------------------------

LAPSE_DAYS = 181


@analysis
def customer_survival_curve(wh: Warehouse) -> DataFrame:
    """Share of customers still active by days since their first purchase (the Kaplan-Meier estimate).

    A customer lapses when 180 days pass without an order.  Customers who have not lapsed when the data ends
    count as at risk for as long as they were observed, and not as lost.
    """
    # A customer has at most one row per calendar day, however many orders.
    days = customer_orders(wh).select("customer_key", F.to_date("order_purchase_timestamp").alias("day")).distinct()
    gone = F.date_add("day", LAPSE_DAYS)
    following = F.lead("day").over(W.partitionBy("customer_key").orderBy("day"))
    end = latest_purchase_date(wh)
    steps = days.select("customer_key", "day", F.when(F.coalesce(following >= gone, F.lit(True)), gone).alias("gone"))
    times = (
        steps.groupBy("customer_key")
        .agg(F.min("day").alias("first"), F.min("gone").alias("gone"))
        .select("first", F.when(F.col("gone") <= end, F.col("gone")).alias("gone"))
        .select(F.date_diff(F.coalesce("gone", end), "first").alias("days_since_first"), F.col("gone").isNotNull().cast("long").alias("_lapsed"))
    )
    # One row per day of observation from here on.
    per_day = times.groupBy("days_since_first").agg(F.count(F.lit(1)).alias("_leaving"), F.sum("_lapsed").alias("lapsed"))
    later = W.orderBy(F.desc("days_since_first")).rowsBetween(W.unboundedPreceding, W.currentRow)
    at_risk = per_day.withColumn("at_risk", F.sum("_leaving").over(later)).where("lapsed > 0")
    earlier = W.orderBy("days_since_first").rowsBetween(W.unboundedPreceding, W.currentRow)
    return at_risk.select(
        "days_since_first", "at_risk", "lapsed", F.product(1 - F.col("lapsed") / F.col("at_risk")).over(earlier).alias("active_share")
    )
