"""Marketing: what each channel's spending brought, and what each customer is likely to buy next."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions.expressions import DELIVERED, month_start
from martlens.operators.lineage import reliable_checkpoint
from martlens.plans.common import money, order_item_totals
from martlens.plans.customers import first_purchases
from martlens.sources.warehouse import Warehouse, analysis

CARRY_OVERS = tuple(k / 10 for k in range(10))


def non_negative_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Factors of the columns of ``x``, none negative, with the least squared distance from ``y``.

    The active-set method: free the factor that would help most, solve for the free ones, and
    fix those at 0 that would turn negative, until no fixed factor would help.
    """
    size = np.linalg.norm(x, axis=0)
    x = x / np.where(size > 0, size, 1)
    factors, free = np.zeros(x.shape[1]), np.zeros(x.shape[1], bool)
    while True:
        gain = np.where(free, -np.inf, x.T @ (y - x @ factors))
        if free.all() or gain.max() <= 1e-10 * max(1.0, np.linalg.norm(y)):
            return factors / np.where(size > 0, size, 1)
        free[gain.argmax()] = True
        while True:
            wanted = np.zeros(len(factors))
            wanted[free] = np.linalg.lstsq(x[:, free], y, rcond=None)[0]
            falling = free & (wanted <= 0)
            if not falling.any():
                break
            step = (factors[falling] / np.maximum(factors[falling] - wanted[falling], 1e-300)).min()
            factors = factors + step * (wanted - factors)
            free &= factors > 1e-14 * max(1.0, factors.max())
            factors[~free] = 0
        factors = wanted


@analysis
def channel_contribution(wh: Warehouse) -> DataFrame:
    """New customers that each marketing channel brought, with effects that last beyond the month of spending.

    A channel's pressure is its spend plus a carried-over share of last month's pressure.  New customers are a constant
    plus a factor times each pressure; the carry-over that explains them best is taken.  Spark counts the customers;
    the fit sees one row per month and channel.
    """
    spend = wh.marketing_spend.groupBy("channel", month_start("month_start").alias("month")).agg(F.sum("spend").alias("spend")).collect()
    schema = "channel string, spend decimal(22,2), carry_over double, new_customers double"
    if not spend:
        return wh.spark.createDataFrame([], schema)
    gained = first_purchases(wh).groupBy(month_start("first_order").alias("month")).count().collect()

    def number(month: dt.date) -> int:
        return month.year * 12 + month.month

    first, last = (f(number(r.month) for r in spend) for f in (min, max))
    channels = sorted({r.channel for r in spend})
    paid, new = np.zeros((last - first + 1, len(channels))), np.zeros(last - first + 1)
    for r in spend:
        paid[number(r.month) - first, channels.index(r.channel)] = r.spend or 0
    for r in gained:
        if first <= number(r.month) <= last:
            new[number(r.month) - first] = r["count"]

    def fit(carry: float) -> tuple[float, float, np.ndarray]:
        pressure = paid.copy()
        for month in range(1, len(pressure)):
            pressure[month] += carry * pressure[month - 1]
        x = np.column_stack([np.ones(len(new)), pressure])
        factors = non_negative_fit(x, new)
        return float(f"{((x @ factors - new) ** 2).sum():.9g}"), carry, factors[1:] * pressure.sum(axis=0)

    _, carry, brought = min(map(fit, CARRY_OVERS), key=lambda found: found[:2])
    totals = {c: sum(r.spend or 0 for r in spend if r.channel == c) for c in channels}
    rows = [(c, str(totals[c]), carry, round(float(n), 2)) for c, n in zip(channels, brought)]
    found = wh.spark.createDataFrame(rows, "channel string, spend string, carry_over double, new_customers double")
    return found.withColumn("spend", money("spend"))


def purchase_rates(histogram: np.ndarray) -> tuple[float, float]:
    """Shape and rate of the gamma distribution of customers' purchase rates, by greatest likelihood.

    ``histogram`` has rows of repeat orders, days observed and customers.  Each customer buys at random at a rate
    of their own.  The search looks at a grid of both logarithms and narrows it around the best point.
    """
    repeats, days, customers = histogram.T
    counts, at = np.unique(repeats, return_inverse=True)
    centre, reach = np.array([0.0, 6.0]), 8.0
    while reach > 1e-4:
        best = (-math.inf, centre)
        for a in np.linspace(-reach, reach, 9):
            shape = math.exp(centre[0] + a)
            rising = np.array([math.lgamma(shape + x) - math.lgamma(shape) for x in counts])[at]
            for b in np.linspace(-reach, reach, 9):
                log_rate = centre[1] + b
                fit = customers @ (rising + shape * log_rate - (shape + repeats) * np.log(math.exp(log_rate) + days))
                best = max(best, (fit, centre + (a, b)), key=lambda found: found[0])
        centre, reach = best[1], reach / 2
    return math.exp(centre[0]), math.exp(centre[1])


def _expected_value(orders: DataFrame, start: Column, run: str, prior_orders: float) -> DataFrame:
    """Expected orders and revenue of every customer in the six months from ``start``."""
    customers = reliable_checkpoint(
        orders.groupBy("customer_key").agg(
            (F.count(F.lit(1)) - 1).alias("repeats"),
            F.date_diff(start, F.to_date(F.min("order_purchase_timestamp"))).alias("days"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )
    # One row per number of orders and week of the first purchase.
    weeks = customers.groupBy("repeats", F.floor(F.col("days") / 7).alias("week")).count().toPandas()
    mean = F.lit(customers.agg(F.sum("revenue") / F.sum(F.col("repeats") + 1)).first()[0] or 0.0)
    shape, rate = purchase_rates(np.column_stack([weeks["repeats"], weeks["week"] * 7 + 3, weeks["count"]]).astype(float)) if len(weeks) else (1.0, 1.0)
    ahead = F.date_diff(F.add_months(start, 6), start)
    expected = (F.col("repeats") + shape) / (F.col("days") + rate) * ahead
    order_value = (F.col("revenue") + prior_orders * mean) / (F.col("repeats") + 1 + prior_orders)
    return customers.select(
        F.lit(run).alias("run"), "customer_key", expected.alias("expected_orders"), (expected * order_value).alias("expected_revenue")
    )


@analysis
def expected_customer_value(wh: Warehouse, backtest_from: dt.date = dt.date(2024, 7, 1), prior_orders: float = 5.0) -> DataFrame:
    """Orders and delivered revenue to expect from each customer in the next six months.

    Run ``current`` learns from all orders; run ``backtest`` only from those before ``backtest_from``, so that it can be
    compared with what followed.  An order's value is the customer's own mean, drawn towards the mean of all
    customers as if they had ``prior_orders`` more orders of that value.
    """
    revenue = order_item_totals(wh).select("order_id", "revenue")
    orders = wh.fact_orders.where(F.col("customer_key").isNotNull()).join(revenue, "order_id", "left").select(
        "customer_key", "order_purchase_timestamp", F.when(F.col("order_status") == DELIVERED, F.col("revenue")).otherwise(0).alias("revenue")
    )
    orders = orders.withColumn("revenue", F.coalesce("revenue", F.lit(0)))
    latest = F.lit(wh.fact_orders.agg(F.max(F.to_date("order_purchase_timestamp"))).first()[0]).cast("date")
    earlier = orders.where(F.col("order_purchase_timestamp") < F.lit(backtest_from).cast("timestamp_ntz"))
    return _expected_value(orders, latest, "current", prior_orders).unionByName(
        _expected_value(earlier, F.lit(backtest_from), "backtest", prior_orders)
    )
