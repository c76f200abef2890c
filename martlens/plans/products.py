"""Products, categories and sellers: Pareto shares, rankings, quality, concentration, growth.

Grouping keys here are properties of the item (its product's category, its seller), so the
work runs at item grain.  The reference's Pareto joins every review row to every item row of
its order; instead of materialising that fan-out, reviews are counted per order and each
item's price is weighted by its order's review count, which gives the same sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from martlens.functions.expressions import month_start, pct_half_up, safe_div, share_pct
from martlens.plans.common import (
    delivered_item_rows,
    money,
    month_range,
    months_between_cols,
    order_scores,
)
from martlens.sources.warehouse import Warehouse, analysis

CATEGORY = "product_category"


def _categorised(rows: DataFrame, wh: Warehouse) -> DataFrame:
    """Attach product_category through product_key; rows whose product is missing drop."""
    return rows.join(wh.dim_products.select("product_key", CATEGORY), "product_key")


# --- Pareto --------------------------------------------------------------------------


def _pareto(per_category: DataFrame) -> DataFrame:
    order = [F.desc("revenue_by_product"), F.asc_nulls_last(CATEGORY)]
    # One row per category (tens to hundreds): a single ordered window is cheap.
    running = F.sum("revenue_by_product").over(W.orderBy(*order).rowsBetween(W.unboundedPreceding, W.currentRow))
    total = F.sum("revenue_by_product").over(W.partitionBy())
    return per_category.select(
        "*",
        pct_half_up(F.col("revenue_by_product"), total, scale=2).alias("pct_revenue_product"),
        pct_half_up(running, total, scale=2).alias("cumulative_pct"),
        running.alias("_running"),
        total.alias("_total"),
    ).orderBy(*order)


def _pareto_rows(wh: Warehouse) -> DataFrame:
    """Category revenue with every review row of an order repeating the order's items."""
    reviews_per_order = wh.fact_reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("_reviews"))
    rows = (
        delivered_item_rows(wh, order_cols=("customer_key",), item_cols=("product_key", "price"))
        .where(F.col("customer_key").isNotNull())
        .join(reviews_per_order, "order_id")
    )
    per = _categorised(rows, wh).groupBy(CATEGORY).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum(F.col("price") * F.col("_reviews")).alias("revenue_by_product"),
    )
    return _pareto(per.withColumn("revenue_by_product", money("revenue_by_product")))


@analysis
def category_pareto(wh: Warehouse) -> DataFrame:
    """Category revenue share and running share as the reference's statement computes them."""
    return _pareto_rows(wh).select(
        CATEGORY, "order_count", "revenue_by_product", "pct_revenue_product", "cumulative_pct"
    )


@analysis
def category_pareto_by_item(wh: Warehouse) -> DataFrame:
    """Category revenue Pareto counting each delivered item (with a customer) exactly once."""
    rows = delivered_item_rows(wh, order_cols=("customer_key",), item_cols=("product_key", "price")).where(
        F.col("customer_key").isNotNull()
    )
    per = _categorised(rows, wh).groupBy(CATEGORY).agg(
        F.count_distinct("order_id").alias("order_count"),
        money(F.sum("price")).alias("revenue_by_product"),
        F.count(F.lit(1)).alias("units_sold"),
    )
    return _pareto(per).select(
        CATEGORY, "order_count", "revenue_by_product", "pct_revenue_product", "cumulative_pct", "units_sold"
    )


@analysis
def pareto_cutoff(wh: Warehouse, threshold: float = 80.0) -> DataFrame:
    """Fewest top categories whose cumulative revenue share reaches ``threshold`` percent."""
    rows = _pareto_rows(wh)
    before = F.col("_running") - F.col("revenue_by_product")
    needed = (before * 100) < (F.col("_total") * F.lit(threshold).cast("decimal(10,4)"))
    return rows.agg(
        F.count_if(needed).alias("categories_needed"),
        F.count(F.lit(1)).alias("total_categories"),
        F.max(F.when(needed, share_pct(F.col("_running"), F.col("_total")))).alias("revenue_pct"),
    ).select(
        "categories_needed",
        "total_categories",
        safe_div(F.col("categories_needed") * 100, F.col("total_categories")).alias("category_pct"),
        "revenue_pct",
    )


# --- rankings ------------------------------------------------------------------------


def _rankings(wh: Warehouse, key: str, rows: DataFrame, top: int) -> DataFrame:
    totals = rows.groupBy(key).agg(money(F.sum("price")).alias("revenue"), F.count(F.lit(1)).alias("units_sold"))
    leaders = totals.orderBy(F.desc("revenue"), F.asc_nulls_last(key)).limit(top)
    # Scores only for the kept groups: a bounded (top-k) key set, so broadcast it.
    kept_orders = rows.join(F.broadcast(leaders.select(key)), rows[key].eqNullSafe(leaders[key]), "left_semi")
    scores = (
        kept_orders.select(key, "order_id")
        .distinct()
        .join(order_scores(wh).select("order_id", "order_score"), "order_id")
        .groupBy(key)
        .agg(F.avg("order_score").alias("avg_score"))
    )
    ranked = leaders.join(scores, leaders[key].eqNullSafe(scores[key]), "left").select(
        leaders[key], "revenue", "units_sold", "avg_score"
    )
    over = W.partitionBy()  # at most ``top`` rows
    return ranked.select(
        key,
        "revenue",
        "units_sold",
        "avg_score",
        F.rank().over(over.orderBy(F.desc("revenue"))).alias("revenue_rank"),
        F.rank().over(over.orderBy(F.desc("units_sold"))).alias("volume_rank"),
        F.rank().over(over.orderBy(F.desc_nulls_last("avg_score"))).alias("score_rank"),
    )


@analysis
def product_rankings(wh: Warehouse, top: int = 20) -> DataFrame:
    """Top products by delivered revenue with units, mean order score and three ranks."""
    rows = delivered_item_rows(wh, item_cols=("product_key", "price"))
    return _rankings(wh, "product_key", rows, top)


@analysis
def category_rankings(wh: Warehouse, top: int = 20) -> DataFrame:
    """Top categories by delivered revenue with units, mean order score and three ranks."""
    rows = _categorised(delivered_item_rows(wh, item_cols=("product_key", "price")), wh)
    return _rankings(wh, CATEGORY, rows, top)


# --- quality, concentration, sellers -------------------------------------------------


@analysis
def product_quality(wh: Warehouse, min_score: float = 3.0, max_return_pct: float = 40.0) -> DataFrame:
    """Returned share of units and review scores per category, flagging poor categories."""
    rows = _categorised(delivered_item_rows(wh, item_cols=("product_key", "price", "is_returned")), wh)
    units = rows.groupBy(CATEGORY).agg(
        F.count(F.lit(1)).alias("units_sold"),
        share_pct(F.count_if(F.col("is_returned")), F.count("is_returned")).alias("return_pct"),
    )
    scores = (
        rows.select(CATEGORY, "order_id")
        .distinct()
        .join(order_scores(wh).select("order_id", "order_score"), "order_id")
        .groupBy(CATEGORY)
        .agg(
            F.avg("order_score").alias("avg_score"),
            share_pct(F.count_if(F.col("order_score") <= 2), F.count(F.lit(1))).alias("negative_pct"),
        )
    )
    joined = units.join(scores, units[CATEGORY].eqNullSafe(scores[CATEGORY]), "left").select(
        units[CATEGORY], "units_sold", "return_pct", "avg_score", "negative_pct"
    )
    flagged = F.coalesce(F.col("avg_score") < min_score, F.lit(False)) | F.coalesce(
        F.col("return_pct") > max_return_pct, F.lit(False)
    )
    return joined.withColumn("is_flagged", flagged)


@analysis
def product_returns_and_reviews(wh: Warehouse, min_score: float = 3.0, max_return_pct: float = 40.0) -> DataFrame:
    """Returned share of units and review scores per product, flagging poor products."""
    rows = delivered_item_rows(wh, item_cols=("product_key", "is_returned"))
    units = rows.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("units_sold"),
        share_pct(F.count_if(F.col("is_returned")), F.count("is_returned")).alias("return_pct"),
    )
    scores = (
        rows.select("product_key", "order_id")
        .distinct()
        .join(order_scores(wh).select("order_id", "order_score"), "order_id")
        .where(F.col("order_score").isNotNull())
        .groupBy("product_key")
        .agg(
            F.count(F.lit(1)).alias("reviewed_orders"),
            F.avg("order_score").alias("avg_score"),
            share_pct(F.count_if(F.col("order_score") <= 2), F.count(F.lit(1))).alias("negative_pct"),
        )
    )
    flagged = F.coalesce(F.col("avg_score") < min_score, F.lit(False)) | F.coalesce(
        F.col("return_pct") > max_return_pct, F.lit(False)
    )
    return units.join(scores, "product_key", "left").select(
        "product_key",
        "units_sold",
        "return_pct",
        F.coalesce("reviewed_orders", F.lit(0)).cast("long").alias("reviewed_orders"),
        "avg_score",
        "negative_pct",
        flagged.alias("is_flagged"),
    )


@analysis
def seller_concentration(wh: Warehouse) -> DataFrame:
    """Per category: sellers, revenue, top seller and its share, and the sum of squared shares."""
    rows = _categorised(delivered_item_rows(wh, item_cols=("product_key", "seller_key", "price")), wh)
    per_seller = rows.groupBy(CATEGORY, "seller_key").agg(F.sum("price").alias("rev"))
    per = per_seller.groupBy(CATEGORY).agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum("rev").alias("revenue"),
        F.max(F.struct(F.col("rev"), (-F.col("seller_key")).alias("neg_key"))).alias("_top"),
        F.sum(F.col("rev") * F.col("rev")).alias("_sq"),
    )
    rev = F.col("revenue").cast("double")
    return per.select(
        CATEGORY,
        "sellers",
        money("revenue").alias("revenue"),
        (-F.col("_top.neg_key")).alias("top_seller_key"),
        F.try_divide(F.col("_top.rev").cast("double"), F.when(rev != 0, rev)).alias("top_seller_share"),
        F.try_divide(F.col("_sq").cast("double"), F.when(rev != 0, rev * rev)).alias("hhi"),
    )


@analysis
def top_sellers_by_state(wh: Warehouse, top: int = 10) -> DataFrame:
    """The ``top`` sellers by delivered revenue in each seller state."""
    rows = delivered_item_rows(wh, item_cols=("seller_key", "price"))
    per_seller = rows.groupBy("seller_key").agg(
        F.sum("price").alias("revenue"), F.count_distinct("order_id").alias("orders")
    )
    placed = per_seller.join(wh.dim_sellers.select("seller_key", "seller_state"), "seller_key")
    rank = F.row_number().over(W.partitionBy("seller_state").orderBy(F.desc("revenue"), F.asc("seller_key")))
    return (
        placed.withColumn("seller_rank", rank)
        .where(F.col("seller_rank") <= top)
        .select("seller_state", "seller_rank", "seller_key", money("revenue").alias("revenue"), "orders")
    )


@analysis
def seller_scorecard(wh: Warehouse) -> DataFrame:
    """One row per seller: orders, units, revenue, late share, mean order score, categories."""
    rows = delivered_item_rows(
        wh, order_cols=("flag_delivered_after_estimated",), item_cols=("seller_key", "product_key", "price")
    )
    basics = rows.groupBy("seller_key").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("units"),
        money(F.sum("price")).alias("revenue"),
    )
    seller_orders = rows.select("seller_key", "order_id", "flag_delivered_after_estimated").distinct()
    per_order = (
        seller_orders.join(order_scores(wh).select("order_id", "order_score"), "order_id", "left")
        .groupBy("seller_key")
        .agg(
            share_pct(
                F.count_if(F.col("flag_delivered_after_estimated") == 1), F.count("flag_delivered_after_estimated")
            ).alias("late_pct"),
            F.avg("order_score").alias("avg_score"),
        )
    )
    categories = (
        rows.select("seller_key", "product_key")
        .distinct()
        .join(wh.dim_products.select("product_key", CATEGORY), "product_key")
        .groupBy("seller_key")
        .agg(F.count_distinct(CATEGORY).alias("categories"))
    )
    return (
        basics.join(per_order, "seller_key", "left")
        .join(categories, "seller_key", "left")
        .select(
            "seller_key",
            "orders",
            "units",
            "revenue",
            "late_pct",
            "avg_score",
            F.coalesce("categories", F.lit(0)).cast("long").alias("categories"),
        )
    )


# --- category time series ------------------------------------------------------------


def category_month_revenue(wh: Warehouse) -> DataFrame:
    """(product_category, month_start, orders, revenue) for delivered items, months with sales."""
    rows = _categorised(
        delivered_item_rows(wh, order_cols=("order_purchase_timestamp",), item_cols=("product_key", "price")), wh
    )
    return rows.groupBy(CATEGORY, month_start("order_purchase_timestamp").alias("month_start")).agg(
        F.count_distinct("order_id").alias("orders"), F.sum("price").alias("revenue")
    )


def category_month_grid(wh: Warehouse, per_month: DataFrame, lo, hi) -> DataFrame:
    """Every category present in ``per_month`` crossed with the months lo..hi (by explode)."""
    return per_month.select(CATEGORY).distinct().select(
        CATEGORY, F.explode(months_between_cols(lo, hi)).alias("month_start")
    )


@analysis
def category_monthly_sales_series(wh: Warehouse) -> DataFrame:
    """Gap-free monthly delivered orders and revenue for every product category."""
    per = category_month_revenue(wh)
    lo, hi = month_range(wh.fact_orders, "order_purchase_timestamp")
    g = category_month_grid(wh, per, lo, hi).alias("g")
    p = per.alias("p")
    joined = g.join(
        p, F.col(f"g.{CATEGORY}").eqNullSafe(F.col(f"p.{CATEGORY}")) & (F.col("g.month_start") == F.col("p.month_start")), "left"
    )
    return joined.select(
        F.col(f"g.{CATEGORY}").alias(CATEGORY),
        F.col("g.month_start").alias("month_start"),
        F.coalesce(F.col("p.orders"), F.lit(0)).cast("long").alias("orders"),
        money(F.coalesce(F.col("p.revenue"), F.lit(0))).alias("revenue"),
    )


@analysis
def category_yoy_growth(wh: Warehouse) -> DataFrame:
    """Revenue per category and month against the same month a year earlier."""
    per = category_month_revenue(wh).select(CATEGORY, "month_start", "revenue")
    lo, hi = month_range(wh.fact_orders, "order_purchase_timestamp")
    # A history of a year or less has no month to compare; the range must still not run backwards.
    start = F.add_months(lo, 12)
    grid = category_month_grid(wh, per, start, F.greatest(start, hi)).where(F.col("month_start") <= hi)
    cur = per.alias("cur")
    prior = per.select(CATEGORY, F.add_months("month_start", 12).alias("month_start"), "revenue").alias("pri")
    g = grid.alias("g")
    joined = g.join(
        cur, F.col(f"g.{CATEGORY}").eqNullSafe(F.col(f"cur.{CATEGORY}")) & (F.col("g.month_start") == F.col("cur.month_start")), "left"
    ).join(
        prior, F.col(f"g.{CATEGORY}").eqNullSafe(F.col(f"pri.{CATEGORY}")) & (F.col("g.month_start") == F.col("pri.month_start")), "left"
    )
    revenue = F.coalesce(F.col("cur.revenue"), F.lit(0))
    prior_rev = F.coalesce(F.col("pri.revenue"), F.lit(0))
    return joined.select(
        F.col(f"g.{CATEGORY}").alias(CATEGORY),
        F.col("g.month_start").alias("month_start"),
        money(revenue).alias("revenue"),
        money(prior_rev).alias("revenue_prior_year"),
        F.try_divide((revenue - prior_rev).cast("double"), F.when(prior_rev != 0, prior_rev.cast("double"))).alias(
            "yoy_growth"
        ),
    )
