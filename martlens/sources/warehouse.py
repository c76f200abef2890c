"""The marketplace warehouse: declared table schemas and lazy loading.

Tables are stored one Parquet dataset per table as ``<root>/<table>.parquet`` (a single file
or a directory of part files).  A table whose stored columns differ from the
declared ones, other than in upper and lower case, raises an error when it is loaded, so no analysis
runs on drifted data.  Each version of a table is looked at once per application.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of each warehouse table, as Spark DDL, in stored column order.
DECLARED_SCHEMAS: dict[str, str] = {
    "dim_customers": (
        "customer_key bigint, customer_id string, customer_zip_prefix string, "
        "customer_city string, customer_state string, customer_region string"
    ),
    "dim_products": (
        "product_key bigint, product_id string, product_category string, "
        "product_name_length int, product_description_length int, product_photos_qty int, "
        "product_weight_g int, product_length_cm int, product_height_cm int, product_width_cm int"
    ),
    "dim_sellers": (
        "seller_key bigint, seller_id string, seller_zip_prefix string, "
        "seller_city string, seller_state string"
    ),
    "fact_orders": (
        "order_id bigint, customer_key bigint, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_timestamp timestamp_ntz, "
        "delivered_timestamp timestamp_ntz, estimated_timestamp timestamp_ntz, "
        "diff_hours_delivered_to_estimated int, flag_delivered_after_estimated int"
    ),
    "fact_order_items": (
        "order_id bigint, order_item_id int, product_key bigint, seller_key bigint, "
        "shipping_limit_timestamp timestamp_ntz, price decimal(12,2), "
        "freight_value decimal(12,2), is_returned boolean"
    ),
    "fact_payments": (
        "order_id bigint, payment_seq int, type string, installments int, value decimal(12,2)"
    ),
    "fact_reviews": (
        "review_id string, order_id bigint, score int, comment_title string, "
        "comment_message string, creation_date date, answer_timestamp timestamp_ntz"
    ),
    "marketing_spend": "month_start date, channel string, spend decimal(12,2)",
    "geolocation": "zip_prefix string, lat double, lng double, city string, state string",
}

# Grain key of each table: the columns that should identify one row.
GRAIN_KEYS: dict[str, tuple[str, ...]] = {
    "dim_customers": ("customer_key",),
    "dim_products": ("product_key",),
    "dim_sellers": ("seller_key",),
    "fact_orders": ("order_id",),
    "fact_order_items": ("order_id", "order_item_id"),
    "fact_payments": ("order_id", "payment_seq"),
    "fact_reviews": ("review_id",),
    "marketing_spend": ("month_start", "channel"),
    "geolocation": ("zip_prefix",),
}

TABLES: tuple[str, ...] = tuple(DECLARED_SCHEMAS)


@functools.lru_cache(maxsize=None)
def declared_schema(table: str) -> T.StructType:
    """The declared schema of ``table`` as a StructType."""
    return T.StructType.fromDDL(DECLARED_SCHEMAS[table])


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


class Warehouse:
    """A set of warehouse tables as DataFrames.

    Built either from a storage root (tables are read on first use, with their declared
    schema) or from DataFrames already in hand, e.g. small tables a test builds.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name in DECLARED_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.root is None:
                raise KeyError(f"table {name!r} was not supplied")
            stored = read_stored(self.spark, table_path(self.root, name))
            self._tables[name] = declared_columns(name, stored)
        return self._tables[name]

    def stored(self, name: str) -> DataFrame | None:
        """The table as stored (its own schema, no declared one), or None if absent."""
        if self.root is None:
            return self._tables.get(name)
        path = table_path(self.root, name)
        return read_stored(self.spark, path) if _modified(self.spark, path) is not None else None

    def present(self) -> list[str]:
        """Names of the warehouse tables that exist under the root (or were supplied)."""
        if self.root is None:
            return [t for t in TABLES if t in self._tables]
        return [t for t in TABLES if _modified(self.spark, table_path(self.root, t)) is not None]


def compare_columns(table: str, stored: T.StructType | None) -> list[tuple[str, str | None, str | None, str]]:
    """Every declared or stored column: name, declared type, stored type and status.

    The status is ``ok``, ``missing``, ``type_mismatch`` or ``unexpected``; names match ignoring case.
    """
    declared = {f.name: f.dataType.simpleString() for f in declared_schema(table)}
    found = {f.name.lower(): f.dataType.simpleString() for f in stored or []}
    rows = []
    for name in [*declared, *(c for c in found if c not in declared)]:
        wanted, got = declared.get(name), found.get(name)
        status = "missing" if got is None else "unexpected" if wanted is None else "ok" if got == wanted else "type_mismatch"
        rows.append((name, wanted, got, status))
    return rows


def declared_columns(table: str, stored: DataFrame) -> DataFrame:
    """The stored table under its declared column names; raises if it departs from them."""
    if wrong := [f"{name} ({status})" for name, _, _, status in compare_columns(table, stored.schema) if status != "ok"]:
        raise ValueError(f"table {table} differs from its declared columns: {', '.join(wrong)}")
    names = {name.lower(): name for name in stored.columns}
    return stored.select(*(F.col(f"`{names[name]}`").alias(name) for name in declared_schema(table).names))


# Schemas of tables already read, by application, path and time of their last change.
_SCHEMAS: dict[tuple[str, str, int | None], T.StructType] = {}


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A table with its own schema, which is read from the files only when they have changed."""
    key = (spark.sparkContext.applicationId, path, _modified(spark, path))
    if key not in _SCHEMAS:
        _SCHEMAS[key] = spark.read.parquet(path).schema
    return spark.read.schema(_SCHEMAS[key]).parquet(path)


def _modified(spark: SparkSession, path: str) -> int | None:
    """When a file or folder was last changed, in milliseconds, or None if there is none."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).getModificationTime() if fs.exists(jpath) else None


def load_warehouse(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


def analysis(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an analysis written against a Warehouse also be called as ``fn(spark, root)``."""

    @functools.wraps(fn)
    def run(source, root: str | None = None, /, **kwargs) -> DataFrame:
        wh = source if isinstance(source, Warehouse) else Warehouse(source, root)
        return fn(wh, **kwargs)

    return run
