"""Exploratory profile and catalog listings of the warehouse.

Each metric is an aggregate over one table; metrics of a table are computed in a single pass
and turned into (metric, value) rows with ``stack``, so the profile costs one scan per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlens.functions.expressions import year_diff
from martlens.sources.warehouse import Warehouse, analysis


def _long_metrics(row: DataFrame, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS STRING)" for n in names)
    return row.select(F.expr(f"stack({len(names)}, {pairs}) AS (metric, value)"))


@analysis
def exploratory_profile(wh: Warehouse) -> DataFrame:
    """Distinct counts, completeness, date spans and score range as (metric, value) rows."""
    ts = "order_purchase_timestamp"
    customers = wh.dim_customers.agg(
        F.count_distinct("customer_city").alias("customer_city_count"),
        F.count_distinct("customer_state").alias("customer_state_count"),
        F.count(F.lit(1)).alias("customer_rows"),
        F.count("customer_city").alias("customer_city_non_null"),
    )
    products = wh.dim_products.agg(F.count_distinct("product_category").alias("product_category_count"))
    orders = wh.fact_orders.agg(
        F.min(ts).alias("_lo"), F.max(ts).alias("_hi"), F.count_distinct(F.to_date(ts)).alias("active_sales_days")
    ).select(
        F.date_format("_lo", "yyyy-MM-dd HH:mm:ss").alias("order_min_purchase"),
        F.date_format("_hi", "yyyy-MM-dd HH:mm:ss").alias("order_max_purchase"),
        year_diff("_lo", "_hi").alias("order_span_years"),
        "active_sales_days",
    )
    reviews = wh.fact_reviews.agg(
        F.min("creation_date").alias("_lo"),
        F.max("creation_date").alias("_hi"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    ).select(
        F.date_format("_lo", "yyyy-MM-dd").alias("review_min_date"),
        F.date_format("_hi", "yyyy-MM-dd").alias("review_max_date"),
        year_diff("_lo", "_hi").alias("review_span_years"),
        "min_score",
        "max_score",
    )
    parts = [_long_metrics(df, df.columns) for df in (customers, products, orders, reviews)]
    return reduce(DataFrame.unionByName, parts)


# Columns whose distinct values the exploratory profile lists, as table.column.
DOMAIN_COLUMNS = (
    "dim_customers.customer_city",
    "dim_customers.customer_state",
    "dim_sellers.seller_city",
    "dim_sellers.seller_state",
    "fact_orders.order_status",
    "fact_payments.type",
)


@analysis
def column_domains(wh: Warehouse) -> DataFrame:
    """Distinct stored values (NULL included) of the profiled columns with their row counts."""
    parts = []
    for qualified in DOMAIN_COLUMNS:
        table, column = qualified.split(".")
        parts.append(
            wh.table(table)
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows_with_value"))
            .select(F.lit(qualified).alias("column_name"), "value", "rows_with_value")
        )
    return reduce(DataFrame.unionByName, parts)


@analysis
def catalog_tables(wh: Warehouse) -> DataFrame:
    """The warehouse tables present, with stored column count and row count."""
    parts = []
    for name in wh.present():
        stored = wh.stored(name)
        parts.append(
            stored.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(len(stored.columns)).alias("column_count"), "row_count"
            )
        )
    if not parts:
        return wh.spark.createDataFrame([], "table_name string, column_count int, row_count bigint")
    return reduce(DataFrame.unionByName, parts)


def stored_columns(wh: Warehouse) -> list[tuple[str, str, int, str, str]]:
    """(table, column, position, type, nullable) of every stored column (schema metadata only)."""
    out = []
    for name in wh.present():
        for pos, field in enumerate(wh.stored(name).schema.fields, start=1):
            out.append((name, field.name.lower(), pos, field.dataType.simpleString(), "YES" if field.nullable else "NO"))
    return out


@analysis
def catalog_columns(wh: Warehouse) -> DataFrame:
    """Every stored column of every present table with position, DDL type and nullability."""
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("ordinal_position", T.IntegerType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("is_nullable", T.StringType()),
        ]
    )
    return wh.spark.createDataFrame(stored_columns(wh), schema)




# --- generic profiling helpers and the individual exploratory statements -------------


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column, NULL included."""
    return df.select(column).distinct()


def cardinality(df: DataFrame, column: str, name: str = "n_distinct") -> DataFrame:
    """Number of distinct non-NULL values of a column."""
    return df.agg(F.count_distinct(column).alias(name))


def completeness(df: DataFrame, column: str, name: str) -> DataFrame:
    """Total rows and rows where the column is not NULL."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"), F.count(column).alias(name))


def date_span(df: DataFrame, column: str, span_name: str = "span_years") -> DataFrame:
    """Earliest and latest value and the calendar years between them."""
    return df.agg(F.min(column).alias("min_date"), F.max(column).alias("max_date")).select(
        "min_date", "max_date", year_diff("min_date", "max_date").alias(span_name)
    )


def value_range(df: DataFrame, column: str, low: str, high: str) -> DataFrame:
    return df.agg(F.min(column).alias(low), F.max(column).alias(high))


@analysis
def customer_cities(wh: Warehouse) -> DataFrame:
    """Distinct customer cities as stored."""
    return distinct_values(wh.dim_customers, "customer_city")


@analysis
def customer_city_count(wh: Warehouse) -> DataFrame:
    """Number of distinct customer cities."""
    return cardinality(wh.dim_customers, "customer_city")


@analysis
def customer_states(wh: Warehouse) -> DataFrame:
    """Distinct customer states as stored."""
    return distinct_values(wh.dim_customers, "customer_state")


@analysis
def customer_state_count(wh: Warehouse) -> DataFrame:
    """Number of distinct customer states."""
    return cardinality(wh.dim_customers, "customer_state")


@analysis
def customer_city_completeness(wh: Warehouse) -> DataFrame:
    """Customer rows and those with a city."""
    return completeness(wh.dim_customers, "customer_city", "non_null_cities")


@analysis
def product_category_count(wh: Warehouse) -> DataFrame:
    """Number of distinct product categories."""
    return cardinality(wh.dim_products, "product_category")


@analysis
def seller_cities(wh: Warehouse) -> DataFrame:
    """Distinct seller cities as stored."""
    return distinct_values(wh.dim_sellers, "seller_city")


@analysis
def seller_states(wh: Warehouse) -> DataFrame:
    """Distinct seller states as stored."""
    return distinct_values(wh.dim_sellers, "seller_state")


@analysis
def order_statuses(wh: Warehouse) -> DataFrame:
    """Distinct order statuses as stored."""
    return distinct_values(wh.fact_orders, "order_status")


@analysis
def payment_types(wh: Warehouse) -> DataFrame:
    """Distinct payment types as stored."""
    return distinct_values(wh.fact_payments, "type")


@analysis
def order_date_span(wh: Warehouse) -> DataFrame:
    """First and last purchase timestamp and the calendar years between them."""
    return date_span(wh.fact_orders, "order_purchase_timestamp")


@analysis
def active_sales_days(wh: Warehouse) -> DataFrame:
    """Number of calendar days with at least one order of any status."""
    return wh.fact_orders.agg(F.count_distinct(F.to_date("order_purchase_timestamp")).alias("active_days"))


@analysis
def review_date_span(wh: Warehouse) -> DataFrame:
    """First and last review date and the calendar years between them."""
    return date_span(wh.fact_reviews, "creation_date", "diff_between_oldest_newest_review")


@analysis
def review_score_range(wh: Warehouse) -> DataFrame:
    """Lowest and highest review score."""
    return value_range(wh.fact_reviews, "score", "min_score", "max_score")
