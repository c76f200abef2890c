"""Market baskets: products and categories bought together.

Pair counts come from the co-occurrence operator (de-duplicate, prune rare items, self-join
on the basket key with large baskets split into bucket pairs).  Frequent itemsets of any
size use Spark ML's parallel FP-growth.  Bundles are connected components of the pair graph.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from martlens.functions.expressions import DELIVERED
from martlens.operators.graph import connected_components
from martlens.operators.lineage import reliable_checkpoint
from martlens.operators.pairs import both_directions, co_occurrence, memberships, prune_rare_items
from martlens.sources.warehouse import Warehouse, analysis


def _order_products(wh: Warehouse) -> DataFrame:
    return memberships(wh.fact_order_items, "order_id", "product_key")


@analysis
def basket_pair_rules(wh: Warehouse, min_orders: int = 2) -> DataFrame:
    """Directed 'bought together' rules between products with support, confidence and lift."""
    members = _order_products(wh)
    baskets = wh.fact_order_items.select(F.count_distinct("order_id")).scalar()
    item_orders = members.groupBy("product_key").agg(F.count(F.lit(1)).alias("_orders"))
    pairs = co_occurrence(prune_rare_items(members, "order_id", "product_key", min_orders), "order_id", "product_key", min_orders)
    rules = both_directions(pairs).select(
        F.col("item_a").alias("antecedent"), F.col("item_b").alias("consequent"), F.col("groups").alias("pair_orders")
    )
    ante = item_orders.select(F.col("product_key").alias("antecedent"), F.col("_orders").alias("_ante"))
    cons = item_orders.select(F.col("product_key").alias("consequent"), F.col("_orders").alias("_cons"))
    n = baskets.cast("double")
    confidence = F.col("pair_orders") / F.col("_ante")
    return (
        rules.join(ante, "antecedent")
        .join(cons, "consequent")
        .select(
            "antecedent",
            "consequent",
            "pair_orders",
            (F.col("pair_orders") / n).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("_cons") / n)).alias("lift"),
        )
    )


@analysis
def basket_frequent_itemsets(wh: Warehouse, min_support: float = 0.001) -> DataFrame:
    """Frequent sets of product categories per order, of any size, with their support."""
    items = wh.fact_order_items.select("order_id", "product_key")
    categorised = items.join(wh.dim_products.select("product_key", "product_category"), "product_key", "left")
    # Counted and then mined: freeze the baskets once so the item shuffle is not run twice.
    baskets = reliable_checkpoint(categorised.groupBy("order_id").agg(F.collect_set("product_category").alias("items")))
    n = baskets.count()
    # Fit slightly below the threshold, then keep exactly the sets reaching it.
    model = FPGrowth(itemsCol="items", minSupport=max(min_support * 0.999, 1e-12), minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    return sets.where(F.col("freq") >= F.lit(min_support * n)).select(
        F.concat_ws("|", F.array_sort("items")).alias("itemset"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("orders"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )


@analysis
def product_bundle_components(wh: Warehouse, min_orders: int = 2) -> DataFrame:
    """Products grouped into bundles: connected by being bought together in ``min_orders`` orders."""
    members = prune_rare_items(_order_products(wh), "order_id", "product_key", min_orders)
    links = co_occurrence(members, "order_id", "product_key", min_orders)
    comps = connected_components(links, "item_a", "item_b")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("product_key"), "component", "component_size"
    )


@analysis
def also_bought_products(wh: Warehouse, top: int = 5) -> DataFrame:
    """For each product, the ``top`` other products most often bought by the same customers.

    Only products with several buyers can share several customers, so only those are paired and counted.
    Partners that share a single customer rank by key behind them; they can only be among the first
    ``top`` other products of some customer, so each purchase meets no more than those.
    """
    purchases = (
        wh.fact_orders.where((F.col("order_status") == DELIVERED) & F.col("customer_key").isNotNull())
        .select("order_id", "customer_key")
        .join(wh.fact_order_items.select("order_id", "product_key"), "order_id")
    )
    members = reliable_checkpoint(memberships(purchases, "customer_key", "product_key"))
    buyers = members.groupBy("product_key").agg(F.count(F.lit(1)).alias("a_customers"))
    repeated = prune_rare_items(members, "customer_key", "product_key", 2)
    shared = both_directions(co_occurrence(repeated, "customer_key", "product_key", 2))
    by_key = F.row_number().over(W.partitionBy("customer_key").orderBy("product_key"))
    first = members.withColumn("_n", by_key).where(F.col("_n") <= top + 1)
    single = (
        members.select("customer_key", F.col("product_key").alias("item_a"))
        .join(first.select("customer_key", F.col("product_key").alias("item_b")), "customer_key")
        .where(F.col("item_a") != F.col("item_b"))
        .select("item_a", "item_b", F.lit(1).cast("long").alias("groups"))
    )
    pairs = shared.unionByName(single).groupBy("item_a", "item_b").agg(F.max("groups").alias("groups"))
    ranked = pairs.withColumn(
        "rank", F.row_number().over(W.partitionBy("item_a").orderBy(F.desc("groups"), F.asc("item_b")))
    ).where(F.col("rank") <= top)
    return ranked.join(buyers, ranked.item_a == buyers.product_key).select(
        F.col("item_a").alias("product_key"),
        F.col("rank").cast("int").alias("rank"),
        F.col("item_b").alias("also_bought_key"),
        F.col("groups").alias("shared_customers"),
        "a_customers",
    )


@analysis
def next_purchase_sequences(wh: Warehouse, min_share: float = 1 / 2000) -> DataFrame:
    """Category sequences that many customers follow over successive purchases, of any length.

    Found by pattern growth (PrefixSpan): each customer is one row, the ordered sets of categories bought.
    ``next_pct`` is the share of those who followed the sequence up to its last step and then took that step too.
    """
    orders = wh.fact_orders.where(F.col("customer_key").isNotNull()).select("order_id", "customer_key", "order_purchase_timestamp")
    categories = wh.dim_products.where(F.col("product_category").isNotNull()).select("product_key", "product_category")
    bought = wh.fact_order_items.select("order_id", "product_key").join(categories, "product_key").join(orders, "order_id")
    baskets = bought.groupBy("customer_key", "order_purchase_timestamp").agg(F.collect_set("product_category").alias("categories"))
    history = F.array_sort(F.collect_list(F.struct("order_purchase_timestamp", "categories")))
    customers = reliable_checkpoint(baskets.groupBy("customer_key").agg(history.alias("history")).select(F.col("history.categories").alias("sequence")))
    count = customers.count()
    least = max(2, math.ceil(count * min_share))
    # Half a customer less, so that rounding cannot exclude a sequence followed by exactly the least number.
    miner = PrefixSpan(minSupport=min((least - 0.5) / max(count, 1), 1.0), maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(customers)
    single = found.where(F.forall("sequence", lambda basket: F.size(basket) == 1) & (F.col("freq") >= least))
    single = reliable_checkpoint(single.select(F.flatten("sequence").alias("steps"), F.col("freq").alias("customers")))
    before = single.select(F.col("steps").alias("_before"), F.col("customers").alias("_followed"))
    longer = single.where(F.size("steps") > 1).withColumn("_before", F.slice("steps", F.lit(1), F.size("steps") - 1))
    return longer.join(before, "_before").select(
        F.array_join("steps", "|").alias("sequence"),
        F.size("steps").alias("steps"),
        "customers",
        (F.col("customers") / count).alias("support"),
        (100.0 * F.col("customers") / F.col("_followed")).alias("next_pct"),
    )
