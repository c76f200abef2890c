"""Jobs that write tables: publish standard analyses, build the flat sales table, clean repeated
fact rows, and run every business question end to end.

Tables are written as Parquet folders under an output root, by default a folder in the
session's warehouse directory (the cluster's shared table location).  A run replaces the previous
run's table as a whole, so a rerun after an interruption ends with exactly one run's rows in every table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.functions.expressions import DELIVERED, month_start
from martlens.operators.lineage import written_table
from martlens.plans import customers, delivery, products, sales
from martlens.plans.checks import require_valid_schema
from martlens.plans.common import delivered_orders, money
from martlens.sources.warehouse import GRAIN_KEYS, Warehouse, analysis

# The standard analyses published as tables, in publishing order.
PUBLISHED = {
    "monthly_sales_series": sales.monthly_sales_series,
    "sales_by_state": sales.sales_by_state,
    "category_rankings": products.category_rankings,
    "seller_scorecard": products.seller_scorecard,
    "customer_rfm_scores": customers.customer_rfm_scores,
    "cohort_retention_matrix": customers.cohort_retention_matrix,
    "late_deliveries_by_seller_state": delivery.late_deliveries_by_seller_state,
    "review_score_by_delay": delivery.review_score_by_delay,
}

# The statements of the business-question script, in its order.
BUSINESS_QUESTIONS = {
    "cohort_order_offsets": customers.cohort_order_offsets,
    "repeat_purchase_rate": customers.repeat_purchase_rate,
    "customer_retention_flags": customers.customer_retention_flags,
    "ltv_segments": customers.ltv_segments,
    "average_revenue_growth": sales.average_revenue_growth,
    "monthly_revenue_growth": sales.monthly_revenue_growth,
    "sales_by_state": sales.sales_by_state,
    "category_pareto": products.category_pareto,
    "late_deliveries_by_seller_state": delivery.late_deliveries_by_seller_state,
    "review_score_by_delay": delivery.review_score_by_delay,
    "days_late_range": delivery.days_late_range,
}

FACT_TABLES = ("fact_order_items", "fact_payments", "fact_reviews")

# The flat sales table, in its column order.
MART_COLUMNS = (
    "order_id", "order_item_id", "order_status", "order_purchase_timestamp", "flag_delivered_after_estimated",
    "customer_key", "customer_state", "customer_region", "product_key", "product_category", "seller_key",
    "seller_state", "price", "freight_value", "is_returned", "review_score",
)

# Rows as JSON keep NULL fields and whole microseconds.
ROW_FORMAT = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def default_output_root(spark: SparkSession) -> str:
    """A folder under the warehouse directory, which a cluster session must name: its default is a local folder."""
    sc = spark.sparkContext
    if not sc.master.startswith("local") and not sc.getConf().contains("spark.sql.warehouse.dir"):
        raise ValueError("set spark.sql.warehouse.dir to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/martlens"


def write_table(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` with ``df`` and return the rows it now holds."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def new_version(df: DataFrame, path: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a folder of its own beside the table at ``path``; returns what it holds, and the folder."""
    folder = f"{path}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder), folder


def put_in_place(spark: SparkSession, folder: str, path: str) -> None:
    """Make the finished table in ``folder`` the one at ``path``; the table it replaces stays as ``<path>-replaced-<id>``.

    Runs that overlap never write to the same folder, so they cannot mix or remove each other's rows: the
    table at ``path`` is always one run's.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    new, current = hadoop.Path(folder), hadoop.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = hadoop.FileContext.getFileContext(current.getFileSystem(conf).getUri(), conf)
    never_overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    for _ in range(50):
        # Another run may put its table here, or move the old one aside, at any moment.
        for source, target, expected in (
            (new, current, "FileAlreadyExistsException"),
            (current, hadoop.Path(f"{path}-replaced-{uuid.uuid4().hex}"), "FileNotFoundException"),
        ):
            try:
                files.rename(source, target, never_overwrite)
            except Py4JJavaError as error:
                if expected not in str(error.java_exception):
                    raise
            else:
                if source is new:
                    return
    raise OSError(f"cannot replace {path}")


@analysis
def analysis_results_publish(wh: Warehouse, output_root: str | None = None) -> DataFrame:
    """Write each standard analysis as its own table and report the rows written."""
    require_valid_schema(wh)
    root = (output_root or default_output_root(wh.spark)).rstrip("/") + "/results"
    written = [(name, write_table(fn(wh), f"{root}/{name}")) for name, fn in PUBLISHED.items()]
    return wh.spark.createDataFrame(written, "analysis string, rows_written bigint")


def _conflicts(clean: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows of the clean copy whose (non-null) grain key occurs more than once."""
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    repeated = clean.where(has_key).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return clean.join(repeated.select(*keys), list(keys), "left_semi")


@analysis
def fact_repeat_cleanup(wh: Warehouse, output_root: str | None = None) -> DataFrame:
    """Write de-duplicated copies of the fact tables and side tables of conflicting keys."""
    root = (output_root or default_output_root(wh.spark)).rstrip("/") + "/clean"
    report = []
    for name in FACT_TABLES:
        raw = wh.table(name)
        keys = GRAIN_KEYS[name]
        rows_in = raw.count()
        clean, clean_folder = new_version(raw.distinct(), f"{root}/{name}")
        rows_out = clean.count()
        conflicting, side_folder = new_version(_conflicts(clean, keys), f"{root}/{name}_conflicts")
        n_keys = conflicting.select(*keys).distinct().count()
        put_in_place(wh.spark, clean_folder, f"{root}/{name}")
        put_in_place(wh.spark, side_folder, f"{root}/{name}_conflicts")
        report.append((name, rows_in, rows_out, rows_in - rows_out, n_keys))
    return wh.spark.createDataFrame(
        report, "table_name string, rows_in bigint, rows_out bigint, repeats_dropped bigint, conflicting_keys bigint"
    )


@analysis
def sales_mart_build(wh: Warehouse, output_root: str | None = None) -> DataFrame:
    """Write one flat row per unit sold, with its order, customer, product, seller and mean review score.

    Item rows loaded twice count once.  Units of unknown customers, products or sellers stay, without
    their attributes; items whose order is missing go to a side table.  Returns the written sales table.
    """
    root = (output_root or default_output_root(wh.spark)).rstrip("/") + "/mart"
    items = wh.fact_order_items.drop("shipping_limit_timestamp").dropDuplicates(["order_id", "order_item_id"])
    orders = wh.fact_orders.select(
        "order_id", "customer_key", "order_status", "order_purchase_timestamp", "flag_delivered_after_estimated"
    )
    scores = wh.fact_reviews.distinct().groupBy("order_id").agg(F.avg("score").alias("review_score"))
    sales_rows = (
        items.join(orders, "order_id")
        .join(scores, "order_id", "left")
        .join(wh.dim_customers.select("customer_key", "customer_state", "customer_region"), "customer_key", "left")
        .join(wh.dim_products.select("product_key", "product_category"), "product_key", "left")
        .join(wh.dim_sellers.select("seller_key", "seller_state"), "seller_key", "left")
        .select(*MART_COLUMNS)
    )
    sales_rows.write.mode("overwrite").parquet(f"{root}/sales")
    items.join(orders, "order_id", "left_anti").write.mode("overwrite").parquet(f"{root}/items_without_order")
    return wh.spark.read.schema(sales_rows.schema).parquet(f"{root}/sales")


@analysis
def customer_mart_build(wh: Warehouse, output_root: str | None = None) -> DataFrame:
    """Write one flat row per customer for loyalty and marketing work, and return the written rows.

    Orders of any status count, units and revenue only where delivered.  Customers without orders stay, with
    zeros.  Item and review rows loaded twice count once.  The returned rows stay readable when a later run
    replaces the table.
    """
    path = (output_root or default_output_root(wh.spark)).rstrip("/") + "/mart/customers"
    ordered = wh.fact_orders.where(F.col("customer_key").isNotNull())
    scores = wh.fact_reviews.distinct().groupBy("order_id").agg(F.avg("score").alias("score"))
    per_customer = ordered.join(scores, "order_id", "left").groupBy("customer_key").agg(
        F.min("order_purchase_timestamp").alias("first_order"),
        F.max("order_purchase_timestamp").alias("last_order"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("flag_delivered_after_estimated") == 1).alias("late_orders"),
        F.avg("score").alias("avg_score"),
    )
    items = wh.fact_order_items.select("order_id", "order_item_id", "product_key", "price").dropDuplicates(["order_id", "order_item_id"])
    per_category = (
        items.join(ordered.where(F.col("order_status") == DELIVERED).select("order_id", "customer_key"), "order_id")
        .join(wh.dim_products.select("product_key", "product_category"), "product_key", "left")
        .groupBy("customer_key", "product_category")
        .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"))
    )
    favourite = F.min(F.when(F.col("product_category").isNotNull(), F.struct(-F.col("units"), "product_category")))
    bought = per_category.groupBy("customer_key").agg(
        favourite["product_category"].alias("top_category"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    since = F.date_diff(customers.latest_purchase_date(wh), F.to_date("last_order"))
    mart = (
        wh.dim_customers.select("customer_key", "customer_state", "customer_region")
        .join(per_customer, "customer_key", "left")
        .join(bought, "customer_key", "left")
        .select(
            "customer_key", "customer_state", "customer_region", "first_order", "last_order", since.alias("days_since_last"),
            *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("orders", "late_orders")), "avg_score",
            F.coalesce("units", F.lit(0).cast("long")).alias("units"), money(F.coalesce("revenue", F.lit(0))).alias("revenue"), "top_category",
        )
    )
    rows = written_table(mart)
    put_in_place(wh.spark, new_version(rows, path)[1], path)
    return rows


@analysis
def sales_cube_build(wh: Warehouse, output_root: str | None = None) -> DataFrame:
    """Write orders, buyers, units and revenue by month, customer state and category, with all subtotals.

    Returns the written table; the flags ``all_months``, ``all_states`` and ``all_categories`` tell totals from unknown values.
    Rows are first added up per order and category, then per buyer, so that no distinct count is needed: an
    order has one month, a buyer one state.
    """
    path = (output_root or default_output_root(wh.spark)).rstrip("/") + "/mart/sales_cube"
    items = wh.fact_order_items.select("order_id", "order_item_id", "product_key", "price").dropDuplicates(["order_id", "order_item_id"])
    orders = delivered_orders(wh, "order_id", "customer_key", month_start("order_purchase_timestamp").alias("month_start"))
    sums = (F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    own = ("order_id", "customer_key", "month_start")
    by_category = written_table(
        items.join(wh.dim_products.select("product_key", "product_category"), "product_key", "left")
        .groupBy("order_id", "product_category")
        .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"))
        .join(orders, "order_id")
    )
    states = wh.dim_customers.select("customer_key", "customer_state")
    parts = []
    for rows, category in ((by_category, ["product_category"]), (by_category.groupBy(*own).agg(*sums), [])):
        for month in (["month_start"], []):
            buyers = rows.groupBy(*month, *category, "customer_key").agg(F.count(F.lit(1)).alias("orders"), *sums)
            cells = buyers.join(states, "customer_key", "left").groupBy(*month, *category, "customer_state").agg(
                F.sum("orders").alias("orders"), F.count("customer_key").alias("customers"), *sums
            )
            totals = cells.groupBy(*month, *category).agg(F.sum("orders").alias("orders"), F.sum("customers").alias("customers"), *sums)
            for part, state in ((cells, True), (totals.where("orders > 0"), False)):
                parts.append(
                    part.select(
                        F.lit(not month).alias("all_months"), F.lit(not state).alias("all_states"), F.lit(not category).alias("all_categories"),
                        (F.col("month_start") if month else F.lit(None).cast("date")).alias("month_start"),
                        (F.col("customer_state") if state else F.lit(None).cast("string")).alias("customer_state"),
                        (F.col("product_category") if category else F.lit(None).cast("string")).alias("product_category"),
                        "orders", "customers", "units", money("revenue").alias("revenue"),
                    )
                )
    cube = reduce(DataFrame.unionAll, parts)
    cube.write.mode("overwrite").parquet(path)
    return wh.spark.read.schema(cube.schema).parquet(path)


@analysis
def business_questions_run(wh: Warehouse) -> DataFrame:
    """Every business-question statement's result set, as (statement, row) JSON rows."""
    parts = [
        fn(wh).select(F.lit(name).alias("statement"), F.to_json(F.struct("*"), ROW_FORMAT).alias("row"))
        for name, fn in BUSINESS_QUESTIONS.items()
    ]
    return reduce(DataFrame.unionByName, parts)
