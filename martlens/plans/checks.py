"""Data-quality checks the analyses rely on: schema, grain, references, value ranges, repeats.

Each check returns a small report DataFrame.  The repeat cleanup also writes de-duplicated
copies of the fact tables and a side table of rows whose grain key still conflicts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.sources.warehouse import GRAIN_KEYS, TABLES, Warehouse, analysis, compare_columns

# --- schema --------------------------------------------------------------------------


def schema_report_rows(wh: Warehouse) -> list[tuple]:
    rows = []
    for name in TABLES:
        stored = wh.stored(name)
        rows += [(name, *column) for column in compare_columns(name, stored.schema if stored else None)]
    return rows


@analysis
def warehouse_schema_check(wh: Warehouse) -> DataFrame:
    """Compare each stored table's columns and types with its declared schema."""
    return wh.spark.createDataFrame(
        schema_report_rows(wh),
        "table_name string, column_name string, declared_type string, found_type string, status string",
    )


class SchemaMismatch(RuntimeError):
    pass


def require_valid_schema(wh: Warehouse) -> None:
    """Raise before any analysis runs if a stored table departs from its declared schema."""
    bad = [r for r in schema_report_rows(wh) if r[4] != "ok"]
    if bad:
        raise SchemaMismatch("warehouse schema check failed: " + "; ".join(f"{t}.{c}: {s}" for t, c, _, _, s in bad))


# --- grain ---------------------------------------------------------------------------


def _grain_report(name: str, df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    keyed = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    distinct_rows = df.distinct().select(F.count(F.lit(1))).scalar()
    return keyed.agg(
        F.sum("_n").alias("total_rows"),
        F.count_if(~has_null).alias("distinct_keys"),
        F.sum(F.when(has_null, F.col("_n")).otherwise(0)).alias("null_key_rows"),
        F.sum(F.when(~has_null & (F.col("_n") > 1), F.col("_n")).otherwise(0)).alias("repeated_key_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        F.lit(",".join(keys)).alias("grain_key"),
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
        distinct_rows.alias("distinct_rows"),
        "distinct_keys",
        F.col("null_key_rows").cast("long").alias("null_key_rows"),
        F.col("repeated_key_rows").cast("long").alias("repeated_key_rows"),
    )


@analysis
def warehouse_grain_check(wh: Warehouse) -> DataFrame:
    """Rows, distinct rows, distinct and null keys, and rows whose grain key repeats, per table."""
    parts = [_grain_report(n, wh.table(n), GRAIN_KEYS[n]) for n in wh.present()]
    return reduce(DataFrame.unionByName, parts)


# --- references ----------------------------------------------------------------------


def _reference(name: str, child: DataFrame, ref: str, parent: DataFrame, parent_key: str) -> DataFrame:
    keys = parent.select(F.col(parent_key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    # Rows are counted per key first, so a frequent or NULL key is a single row in the join.
    counted = child.groupBy(F.col(ref).alias("_k")).agg(F.count(F.lit(1)).alias("_n")).join(keys, "_k", "left")

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))

    return counted.agg(
        rows_where(F.lit(True)).alias("child_rows"),
        rows_where(F.col("_k").isNull()).alias("null_rows"),
        rows_where(F.col("_k").isNotNull() & F.col("_hit").isNull()).alias("orphan_rows"),
    ).select(F.lit(name).alias("relation"), "child_rows", "null_rows", "orphan_rows")


@analysis
def warehouse_reference_check(wh: Warehouse) -> DataFrame:
    """References between tables that find no match (and would silently drop in inner joins)."""
    o, i = wh.fact_orders, wh.fact_order_items
    parts = [
        _reference("orders_customer", o, "customer_key", wh.dim_customers, "customer_key"),
        _reference("items_order", i, "order_id", o, "order_id"),
        _reference("items_product", i, "product_key", wh.dim_products, "product_key"),
        _reference("items_seller", i, "seller_key", wh.dim_sellers, "seller_key"),
        _reference("payments_order", wh.fact_payments, "order_id", o, "order_id"),
        _reference("reviews_order", wh.fact_reviews, "order_id", o, "order_id"),
        _reference("customers_zip", wh.dim_customers, "customer_zip_prefix", wh.geolocation, "zip_prefix"),
        _reference("sellers_zip", wh.dim_sellers, "seller_zip_prefix", wh.geolocation, "zip_prefix"),
        _reference("orders_items", o, "order_id", i, "order_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


# --- value ranges --------------------------------------------------------------------

# Order statuses and payment types the analyses know, as stored text.
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved")
PAYMENT_TYPES = ("card", "bank_slip", "voucher", "debit", "undefined")


def _rule(name: str, value: Column, ok: Column) -> Column:
    checked, failing = F.count(value), F.count_if(value.isNotNull() & ~ok)
    return F.struct(F.lit(name).alias("rule"), checked.alias("checked_rows"), failing.alias("failing_rows"))


def _check_rules(df: DataFrame, *rules: Column) -> DataFrame:
    """One row per rule, all from one pass over ``df``."""
    return df.agg(F.array(*rules).alias("rules")).select(F.inline("rules"))


@analysis
def value_range_check(wh: Warehouse) -> DataFrame:
    """Rows checked and failing for each value-range rule the analyses assume."""
    score, status = F.col("score"), F.col("order_status")
    diff, flag = F.col("diff_hours_delivered_to_estimated"), F.col("flag_delivered_after_estimated")
    parts = [
        _check_rules(wh.fact_reviews, _rule("score_1_to_5", score, score.between(1, 5))),
        _check_rules(
            wh.fact_orders,
            _rule("status_known", status, status.isin(*ORDER_STATUSES)),
            _rule("lateness_not_early", diff, diff <= 0),
            _rule("late_flag_binary", flag, flag.isin(0, 1)),
        ),
        _check_rules(wh.fact_payments, _rule("payment_type_known", F.col("type"), F.col("type").isin(*PAYMENT_TYPES))),
        _check_rules(wh.fact_order_items, _rule("price_positive", F.col("price"), F.col("price") > 0)),
    ]
    return reduce(DataFrame.unionByName, parts)


