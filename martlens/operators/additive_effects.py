"""Separate the effects of several factors on a value: one effect per level, all fitted together.

Each case has one level of every factor.  The effects minimise the squared errors plus the effects' own
squares, which fixes them uniquely and keeps those of rare levels small.  The conjugate gradient method
solves this: a round joins the current direction to the cells (cases with equal levels, added up), sums it
per level, and sends a single row of sums to the driver.  No matrix is built, and rounds do not grow with
the number of cases.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.operators.lineage import written_table


def _per_level(cells: DataFrame, factors: Sequence[str], **sums: Column) -> DataFrame:
    """Sums over the cells of each level: factor, level and the named sums."""
    levels = F.explode(F.array(*(F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in factors)))
    rows = cells.select(levels.alias("_at"), *(value.alias(name) for name, value in sums.items()))
    return rows.groupBy("_at.factor", "_at.level").agg(*(F.sum(name).alias(name) for name in sums))


def additive_effects(cells: DataFrame, factors: Sequence[str], tolerance: float = 1e-3) -> DataFrame:
    """Effects of all levels: factor, level, effect.

    ``cells`` has a string column for each factor (never null), ``n`` cases and their ``total`` deviation from the
    overall mean.  No effect is further than ``tolerance`` from the exact solution.
    """
    cells = written_table(cells.groupBy(*factors).agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    state = _per_level(cells, factors, weight=F.col("n"), left=F.col("total")).select(
        "factor", "level", (F.col("weight") + 1.0).alias("weight"), "left", F.lit(0.0).alias("effect"), F.lit(0.0).alias("way")
    )
    ratio = 0.0  # of the last direction, carried over into the next one
    while True:
        # `left` is what the effects found so far leave unexplained, `way` the direction of the next step.
        state = written_table(state.withColumn("way", F.col("left") / F.col("weight") + ratio * F.col("way")))
        spread = cells.select("*", F.lit(0.0).alias("_way"))
        for factor in factors:
            side = state.where(F.col("factor") == factor).select(F.col("level").alias(factor), "way")
            spread = spread.join(side, factor).withColumn("_way", F.col("_way") + F.col("way")).drop("way")
        image = _per_level(spread, factors, image=F.col("n") * F.col("_way"))
        state = written_table(
            state.join(image, ["factor", "level"]).withColumn("image", F.col("image") + F.col("way"))
        )
        left, image, weight = F.col("left"), F.col("image"), F.col("weight")
        s = state.agg(
            F.sum(left * left / weight).alias("before"),
            F.sum(F.col("way") * image).alias("curve"),
            F.sum(left * image / weight).alias("cross"),
            F.sum(image * image / weight).alias("square"),
            F.sum(left * left).alias("error"),
            F.sum(left * image).alias("error_cross"),
            F.sum(image * image).alias("error_square"),
        ).first()
        if not s["curve"]:
            break  # no cases, or nothing left to explain
        step = s["before"] / s["curve"]
        state = state.withColumn("effect", F.col("effect") + step * F.col("way")).withColumn("left", left - step * image).drop("image")
        # The penalty makes this norm a bound on the distance from the solution.
        if math.sqrt(max(0.0, s["error"] - 2 * step * s["error_cross"] + step**2 * s["error_square"])) <= tolerance:
            break
        ratio = (s["before"] - 2 * step * s["cross"] + step**2 * s["square"]) / s["before"]
    return state.select("factor", "level", "effect")
