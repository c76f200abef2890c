"""Connected components of an undirected graph given as an edge DataFrame.

Minimum-label propagation with pointer jumping: every vertex starts with the smallest id among
itself and its neighbours, then repeatedly takes the smallest label among its neighbours' labels
and the label of its own label (a label is always a vertex of the same component, so jumping
through it is safe and shortens long chains), until no label changes.  Each
round is a join and an aggregation on the vertex key; the label table is checkpointed to
the shared checkpoint folder every round so lineage stays short and a lost executor only
costs the current round.  Only the count of changed labels reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.operators.lineage import reliable_checkpoint


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return ``vertex, component`` where component is the smallest vertex id in its group.

    Only vertices that appear in ``edges`` are returned.
    """
    links = edges.select(F.col(src).alias("v"), F.col(dst).alias("n")).where(F.col("v") != F.col("n"))
    links = reliable_checkpoint(links.unionByName(links.select(F.col("n").alias("v"), F.col("v").alias("n"))).distinct())
    labels = reliable_checkpoint(
        links.groupBy("v").agg(F.least(F.col("v"), F.min("n")).alias("label"))
    )
    while True:
        proposed = (
            links.join(labels.withColumnRenamed("v", "n").withColumnRenamed("label", "nl"), "n")
            .groupBy("v")
            .agg(F.min("nl").alias("nl"))
        )
        hopped = labels.join(proposed, "v", "left").select(
            "v",
            F.col("label").alias("_old"),
            F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label"),
        )
        jump = hopped.select(F.col("v").alias("label"), F.col("label").alias("jl"))
        # The previous label rides along, so counting changes is a scan of the checkpoint.
        updated = reliable_checkpoint(
            hopped.join(jump, "label", "left").select(
                "v", "_old", F.least(F.col("label"), F.coalesce(F.col("jl"), F.col("label"))).alias("label")
            )
        )
        changed = updated.where(F.col("label") != F.col("_old")).count()
        labels = updated.select("v", "label")
        if changed == 0:
            break
    return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))
