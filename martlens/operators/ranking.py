"""Exact global ranking and equal-count tiles without a one-partition window.

``F.ntile(k).over(Window.orderBy(...))`` moves every row into a single task.  Here the rows
are range-partitioned on the sort key (Spark samples the key to pick balanced bounds),
sorted within each range and frozen with a reliable checkpoint so that partition ids and
positions are stable.  Each row's global rank is then the number of rows in earlier ranges
(a table with one row per partition, broadcast) plus its position in its own range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from martlens.operators.lineage import reliable_checkpoint


def global_row_number(
    df: DataFrame, order: Sequence[Column], name: str = "row_number", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) for the result to be
    deterministic.  Also adds ``_rows``, the total row count, for callers that cut tiles.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = reliable_checkpoint(
        df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    )
    positioned = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    # One row per range partition: bounded by the partition count, so safe to broadcast.
    offsets = (
        positioned.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .withColumn("_rows", F.sum("_n").over(W.partitionBy()))
        .select("_part", "_offset", "_rows")
    )
    return (
        positioned.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_pos") + 1)
        .drop("_part", "_pos", "_offset")
    )


def tile_of_rank(rank: Column, rows: Column, tiles: int) -> Column:
    """Tile (1..tiles) of a 1-based rank among ``rows`` rows, as SQL NTILE assigns it.

    Tiles hold ``rows div tiles`` rows and the first ``rows mod tiles`` hold one more.
    """
    q = F.floor(rows / tiles).cast("long")
    m = rows - q * tiles
    cut = m * (q + 1)
    first = F.floor((rank - 1) / (q + 1)) + 1
    rest = m + F.floor((rank - cut - 1) / F.greatest(q, F.lit(1))) + 1
    return F.when(rank <= cut, first).otherwise(rest).cast("int")


def global_ntile(
    df: DataFrame, order: Sequence[Column], tiles: int, name: str = "tile"
) -> DataFrame:
    """Equal-count tiles over the total order ``order`` (exactly SQL NTILE), distributed."""
    ranked = global_row_number(df, order, name="_rank")
    return ranked.withColumn(name, tile_of_rank(F.col("_rank"), F.col("_rows"), tiles)).drop(
        "_rank", "_rows"
    )
