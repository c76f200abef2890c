"""Row sets that many analyses start from.

Item rows are aggregated to order grain as early as possible: an order's revenue and item
count are summed where the items are read (with map-side partial aggregation), so every
analysis whose grouping key is a property of the order joins one row per order instead of
one per item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions.expressions import DELIVERED, month_start
from martlens.sources.warehouse import Warehouse

MONEY = "decimal(22,2)"


def delivered_orders(wh: Warehouse, *cols: str) -> DataFrame:
    """Orders whose status is exactly 'delivered' (the filter is pushed into the scan)."""
    orders = wh.fact_orders.where(F.col("order_status") == DELIVERED)
    return orders.select(*cols) if cols else orders


def order_item_totals(wh: Warehouse) -> DataFrame:
    """One row per order_id present in the items: revenue (sum of price) and item rows."""
    return wh.fact_order_items.groupBy("order_id").agg(
        F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("item_rows")
    )


def delivered_order_revenue(wh: Warehouse, *order_cols: str) -> DataFrame:
    """Delivered orders that have item rows, with their revenue; columns order_id, *order_cols, revenue."""
    return delivered_orders(wh, "order_id", *order_cols).join(
        order_item_totals(wh).select("order_id", "revenue", "item_rows"), "order_id"
    )


def delivered_item_rows(wh: Warehouse, order_cols=(), item_cols=("price",)) -> DataFrame:
    """Item rows of delivered orders (every row counts, repeats included)."""
    items = wh.fact_order_items.select("order_id", *item_cols)
    return delivered_orders(wh, "order_id", *order_cols).join(items, "order_id")


def order_scores(wh: Warehouse) -> DataFrame:
    """One row per reviewed order: fractional mean score, plus score sum and review rows."""
    return wh.fact_reviews.groupBy("order_id").agg(
        F.avg("score").alias("order_score"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("review_rows"),
    )


def month_range(df: DataFrame, ts: str) -> tuple[Column, Column]:
    """First and last month_start of ``ts`` in ``df`` as scalar-subquery columns."""
    bounds = df.select(F.struct(F.min(month_start(ts)).alias("lo"), F.max(month_start(ts)).alias("hi"))).scalar()
    return bounds["lo"], bounds["hi"]


def months_between_cols(lo: Column, hi: Column) -> Column:
    """Array of month starts from lo to hi (inclusive)."""
    return F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))


def money(c: Column | str) -> Column:
    """Cast a summed money column back to the reported decimal(22,2)."""
    return (F.col(c) if isinstance(c, str) else c).cast(MONEY)
