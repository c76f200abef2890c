"""What customers write in their reviews, and what their scores depend on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlens.functions.expressions import days_late
from martlens.operators.additive_effects import additive_effects
from martlens.operators.lineage import reliable_checkpoint
from martlens.plans.common import delivered_orders, order_scores
from martlens.plans.delivery import DIFF_HOURS, delay_bucket
from martlens.sources.warehouse import Warehouse, analysis

# A letter with all letters and combining marks that follow it directly.
WORD = r"\p{L}[\p{L}\p{M}]*"
LOW_SCORE = 2
TOP_WORDS = 20


@analysis
def review_complaint_words(wh: Warehouse, top: int = TOP_WORDS) -> DataFrame:
    """The words most typical of each category's low-scored reviews.

    A word's excess is its share of the low reviews less its share of the others.  Both shares have the
    same denominators within a category, so words are ranked by whole numbers, free of rounding.
    """
    reviews = wh.fact_reviews.where(F.col("comment_message").isNotNull()).distinct()
    written = reviews.select(
        "order_id",
        F.coalesce(F.col("score") <= LOW_SCORE, F.lit(False)).alias("low"),
        F.array_distinct(F.transform(F.regexp_extract_all("comment_message", F.lit(WORD), F.lit(0)), F.lower)).alias("words"),
    )
    categories = (
        wh.fact_order_items.select("order_id", "product_key")
        .join(wh.dim_products.select("product_key", "product_category"), "product_key")
        .select("order_id", "product_category")
        .distinct()
    )
    placed = written.join(categories, "order_id")

    def low_and_other(low: str, other: str) -> list:
        return [F.count_if("low").alias(low), F.count_if(~F.col("low")).alias(other)]

    sizes = placed.groupBy(F.col("product_category").alias("_category")).agg(*low_and_other("all_low", "all_other"))
    words = placed.select("product_category", "low", F.explode("words").alias("word"))
    counts = words.groupBy("product_category", "word").agg(*low_and_other("low_reviews", "other_reviews"))

    def whole(name: str):
        return F.col(name).cast("decimal(19,0)")

    others = F.greatest(whole("all_other"), F.lit(1))
    excess = whole("low_reviews") * others - whole("other_reviews") * whole("all_low")
    ranked = (
        counts.join(sizes, F.col("product_category").eqNullSafe(F.col("_category")))
        .withColumn("excess", excess)
        .where(F.col("excess") > 0)
        .withColumn("rank", F.row_number().over(W.partitionBy("product_category").orderBy(F.desc("excess"), "word")))
    )
    return ranked.where(F.col("rank") <= top).select(
        "product_category",
        "rank",
        "word",
        "low_reviews",
        (F.col("low_reviews") / F.col("all_low")).alias("low_share"),
        (F.col("other_reviews") / F.greatest("all_other", F.lit(1))).alias("other_share"),
    )


@analysis
def delay_or_product_effect(wh: Warehouse) -> DataFrame:
    """Whether low scores come from late delivery, the seller or the product: each one's effect beside the others'.

    Every product that a seller sold in a delivered and reviewed order is a case with the order's score.
    ``avg_score`` is the plain mean over a level's cases, ``adjusted_score`` the score to expect from it if the
    other two were average.
    """
    orders = delivered_orders(wh, "order_id", DIFF_HOURS).join(order_scores(wh).select("order_id", "order_score"), "order_id")
    orders = orders.select("order_id", "order_score", delay_bucket(days_late(DIFF_HOURS), extended=True).alias("delay"))
    items = wh.fact_order_items.select("order_id", F.col("seller_key").cast("string").alias("seller"), F.col("product_key").cast("string").alias("product"))
    cases = reliable_checkpoint(items.distinct().join(orders, "order_id"))
    mean = cases.agg(F.avg("order_score")).first()[0] or 0.0
    factors = ("delay", "seller", "product")
    effects = additive_effects(cases.select(*factors, F.lit(1).alias("n"), (F.col("order_score") - mean).alias("total")), factors, tolerance=2e-3)
    level = F.explode(F.array(*(F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in factors)))
    plain = cases.select(level.alias("_at"), "order_id", "order_score").groupBy("_at.factor", "_at.level").agg(
        F.count_distinct("order_id").alias("orders"), F.avg("order_score").alias("avg_score")
    )
    return plain.join(effects, ["factor", "level"]).select(
        "factor", "level", "orders", "avg_score", (F.col("effect") + mean).alias("adjusted_score")
    )
