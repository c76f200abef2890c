"""Stock planning: how low a product's stock may fall before it must be ordered again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.expressions import fractional_days, month_start
from martlens.plans.common import delivered_orders
from martlens.sources.warehouse import Warehouse, analysis


def covering_stock(sold: np.ndarray, days: int, wait: np.ndarray, share: float) -> int:
    """Smallest stock that covers the demand until new stock arrives with probability ``share``.

    ``sold`` has the units of each day with a sale, out of ``days`` days; ``wait`` the probability of every number of
    days until arrival.  Demand over n days is one day's distribution convolved n times, which the Fourier
    transform turns into a power; the powers are weighted and added, and one inverse transform gives the answer.
    """
    most = int(sold.max()) * max(1, len(wait) - 1)
    size = 2 ** most.bit_length()
    day = np.bincount(sold, minlength=size) / days
    day[0] = 1 - len(sold) / days
    one_day = np.fft.rfft(day)
    demand = np.zeros_like(one_day)
    for chance in wait[::-1]:
        demand = demand * one_day + chance
    return int(np.argmax(np.cumsum(np.fft.irfft(demand, size)) >= share - 1e-12))


@analysis
def reorder_levels(wh: Warehouse, share: float = 0.95) -> DataFrame:
    """Stock at which each product must be reordered in the busiest month, so that it lasts until new stock arrives.

    Demand on a day is that of a random day of the month; restocking takes as long as a random delivery.  Both
    figures are NULL if nothing was ever delivered.  Products with the same daily sales, as most
    rarely sold ones have, are computed once.  Memory for a product grows with the units it sells while restocking lasts.
    """
    items = wh.fact_order_items.select("order_id", "order_item_id", "product_key").dropDuplicates(["order_id", "order_item_id"])
    bought = wh.fact_orders.select("order_id", F.to_date("order_purchase_timestamp").alias("day"))
    daily = items.join(bought, "order_id").groupBy("product_key", "day").agg(F.count(F.lit(1)).alias("units"))
    months = daily.groupBy(month_start("day").alias("month")).agg(F.sum("units").alias("units"))
    peak = months.orderBy(F.desc("units"), "month").first()
    wait_days = F.greatest(F.ceil(fractional_days("order_purchase_timestamp", "delivered_timestamp")), F.lit(0))
    # One row per number of days.
    waits = delivered_orders(wh).where(F.col("delivered_timestamp").isNotNull()).groupBy(wait_days.alias("days")).count().collect()
    wait = np.bincount([r["days"] for r in waits], [r["count"] for r in waits]) if waits else np.zeros(0)
    wait = wait / max(1.0, wait.sum())
    mean_wait = float(wait @ np.arange(len(wait))) if waits else None
    month = peak.month if peak else None
    days = pd.Timestamp(month).days_in_month if peak else 1

    sales = daily.where(month_start("day") == F.lit(month)).groupBy("product_key").agg(
        F.sum("units").alias("peak_units"), F.array_sort(F.collect_list("units")).alias("sold")
    )

    def levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(reorder_level=[covering_stock(np.asarray(sold), days, wait, share) for sold in batch["sold"]])

    if not waits:
        return sales.select("product_key", "peak_units", F.lit(None).cast("double").alias("expected_demand"), F.lit(None).cast("long").alias("reorder_level"))
    known = sales.select("sold").distinct().mapInPandas(levels, "sold array<bigint>, reorder_level bigint")
    return sales.join(known, "sold").select(
        "product_key", "peak_units", (F.col("peak_units") * F.lit(mean_wait) / days).alias("expected_demand"), "reorder_level"
    )
