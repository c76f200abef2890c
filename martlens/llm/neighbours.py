"""Approximate nearest neighbours by inner product, with shifted space-filling curves.

Vectors are projected to a few dimensions and sorted along a Hilbert curve, which keeps most near vectors
near in the order.  Several curves, each with its own projection and shift, miss different pairs.  Spark
sorts the ids along every curve and cuts it into blocks of equal size; a query meets all vectors of its own
block and of those near it, and the best of all curves are merged by their exact inner products.  The vectors
themselves move once for each curve, to their block; only queries, the smaller part, are copied to several blocks.

Larger vectors have larger products with everything, so each vector gets one more coordinate that makes
all lengths equal; queries have 0 there.  Then the nearest vector is the one with the largest product.

How many blocks a query has to meet depends on the data: where neighbours are hardly nearer than other vectors,
as in random data of many dimensions, they lie far apart on every curve.  So a sample of the queries is first
compared with all vectors, and the windows are made wide enough to hold nearly all neighbours of the sample.
Where such windows hold as much as the table, every query meets every vector once, and the result is exact.
This holds for tables of every size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.operators.ranking import global_row_number

CURVES = 4
# Blocks hold at most this many rows, and fewer if a curve would have fewer than LEAST_BLOCKS otherwise.
BLOCK_ROWS, LEAST_BLOCKS = 16_384, 32
AXES, BITS = 8, 7
# Queries compared with all vectors to set the windows, and the share of their neighbours that windows must hold.
SAMPLE, HELD = 200, 0.95


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of integer grid cells (rows x axes, ``bits`` bits each).

    Skilling's method: undo the rotations from the highest bit down, take the Gray code, interleave.
    """
    x = [cells[:, k].astype(np.int64) for k in range(cells.shape[1])]
    for level in reversed(range(1, bits)):
        bit, low = 1 << level, (1 << level) - 1
        for k in range(len(x)):
            set_ = (x[k] & bit) != 0
            swap = np.where(set_, 0, (x[0] ^ x[k]) & low)
            x[0] = np.where(set_, x[0] ^ low, x[0] ^ swap)
            if k:
                x[k] = x[k] ^ swap
    for k in range(1, len(x)):
        x[k] = x[k] ^ x[k - 1]
    turn = np.zeros(len(cells), np.int64)
    for level in reversed(range(1, bits)):
        turn ^= np.where((x[-1] & (1 << level)) != 0, (1 << level) - 1, 0)
    position = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in x:
            position = (position << 1) | (((axis ^ turn) >> level) & 1)
    return position


def curve_positions(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Positions of unit vectors along one of the shifted curves."""
    random = np.random.default_rng(1000 + curve)
    axes, _ = np.linalg.qr(random.standard_normal((vectors.shape[1], min(AXES, vectors.shape[1]))))
    spread = vectors @ axes * np.sqrt(vectors.shape[1])
    even = 1 / (1 + np.exp(-1.702 * spread))  # near the normal distribution function, so cells fill evenly
    shifted = (even + random.random(axes.shape[1])) / 2
    return hilbert_positions(np.minimum((shifted * (1 << BITS)).astype(np.int64), (1 << BITS) - 1), BITS)


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and products of its ``k`` nearest rows, ties to smaller ids."""
    for first in range(0, len(queries), 64):
        products = queries[first : first + 64] @ rows.T
        for at, near in enumerate(products, first):
            near[ids == query_ids[at]] = -np.inf
            least = np.partition(near, -k)[-k] if len(near) > k else -np.inf
            # Products are summed anew in one order, so that equal vectors have equal products.
            found = np.flatnonzero((near >= least - 1e-9 * max(1.0, abs(least))) & (near > -np.inf) if np.isfinite(least) else near > -np.inf)
            exact = (rows[found] * queries[at]).sum(axis=1)
            best = np.lexsort((ids[found], -exact))[:k]
            yield ids[found[best]], exact[best]


def found_table(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> pa.Table:
    """The nearest rows of all queries: query_id, vec_id, score."""
    found = list(nearest_in_block(queries, query_ids, rows, ids, k))
    near, score = (np.concatenate([f[i] for f in found]) if found else np.zeros(0) for i in (0, 1))
    sizes = [len(f[0]) for f in found]
    return pa.table({"query_id": np.repeat(query_ids, sizes), "vec_id": near.astype(np.int64), "score": score.astype(float)})


def best_of(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all finds of each query: query_id, rank, vec_id, score."""
    best = F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "b")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("b.vec_id").alias("vec_id"), (-F.col("b.far")).alias("score")
    )


def needed_reach(own: DataFrame, places: DataFrame, width: int, k: int) -> int:
    """Blocks on either side that a query has to meet, by a sample of the queries and their true neighbours."""
    sample = own.where("query").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "embedding").collect()
    asked_ids = np.array([r.vec_id for r in sample], np.int64)
    asked = np.array([r.embedding for r in sample], float).reshape(len(sample), width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("embedding").flatten().to_numpy().astype(float).reshape(len(batch), width)
            yield from found_table(asked, asked_ids, x, batch.column("vec_id").to_numpy(), k).to_batches()

    true = best_of(own.select("vec_id", "embedding").mapInArrow(search, "query_id long, vec_id long, score double"), k).select("query_id", "vec_id")
    rows = places.where("not query").select("vec_id", "curve", "block").join(F.broadcast(true), "vec_id")
    queries = places.where("query").select(F.col("vec_id").alias("query_id"), "curve", F.col("block").alias("own_block"))
    apart = rows.join(queries, ["query_id", "curve"]).groupBy("query_id", "vec_id").agg(F.min(F.abs(F.col("block") - F.col("own_block"))).alias("apart"))
    return int(apart.agg(F.expr(f"percentile_disc({HELD}) within group (order by apart)")).first()[0] or 0)


def nearest_neighbours(
    vectors: DataFrame, is_query: str, k: int = 20, curves: int = CURVES, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The ``k`` nearest other rows of each query row: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id (unique) and embedding; ``is_query`` is a SQL condition on them.  Vectors that are null,
    zero, or hold null or non-finite numbers take no part, nor do those whose length is not the usual one.
    """
    sound = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    own = vectors.where(sound).select("vec_id", "embedding", F.expr(is_query).alias("query"))
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    shape = own.agg(F.mode(F.size("embedding")), F.max(squares), F.count("*"), F.count_if("query")).first()
    width, longest = shape[0] or 0, shape[1] or 1.0
    own = own.where(F.size("embedding") == width)
    placed_rows = shape[2] + shape[3]  # a query has a place as a row and one as a query
    block_rows = max(1, min(block_rows, -(-placed_rows // LEAST_BLOCKS)))
    blocks = -(-placed_rows // block_rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("embedding").flatten().to_numpy().astype(float).reshape(len(batch), width)
            asked = np.flatnonzero(batch.column("query").to_numpy(zero_copy_only=False).astype(bool))
            rest = np.sqrt(np.maximum(longest - (x**2).sum(1), 0))
            as_row = np.column_stack([x, rest]) / np.sqrt(longest)
            as_query = np.column_stack([x[asked], np.zeros(len(asked))]) / np.linalg.norm(x[asked], axis=1, keepdims=True)
            for curve in range(curves):
                for unit, which, query in ((as_row, np.arange(len(x)), False), (as_query, asked, True)):
                    part = batch.take(pa.array(which))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(which), curve, np.int32)),
                            pa.array(curve_positions(unit, curve)),
                            pa.array(np.full(len(which), query)),
                            part.column("vec_id"),
                        ],
                        ["curve", "position", "query", "vec_id"],
                    )

    placed = own.mapInArrow(place, "curve int, position long, query boolean, vec_id long")
    order = [F.col(c) for c in ("curve", "position", "vec_id", "query")]
    ranked = global_row_number(placed, order, "_rank")
    block = F.floor(((F.col("_rank") - 1) % F.greatest(F.col("_rows") / curves, F.lit(1))) / block_rows).cast("int")
    places = ranked.select("vec_id", "curve", "query", block.alias("block"))
    reach = max(1, needed_reach(own, places, width, k))
    if curves * (2 * reach + 1) >= blocks:
        places, reach = places.where("curve = 0"), blocks
    # A block's queries are split by their own place, so that no group holds more of them than a few blocks' rows.
    span = max(1, BLOCK_ROWS * blocks // max(1, shape[3]))

    def window(unit: int) -> Column:
        low, high = F.greatest(F.col("block") - reach, F.lit(0)), F.least(F.col("block") + reach, F.lit(max(blocks - 1, 0)))
        return F.sequence(F.floor(low / unit).cast("int"), F.floor(high / unit).cast("int"))

    own_part = F.floor(F.col("block") / span).cast("int")
    meetings = F.when(F.col("query"), F.transform(window(1), lambda b: F.struct(b.alias("block"), own_part.alias("part")))).otherwise(
        F.transform(window(span), lambda part: F.struct(F.col("block").alias("block"), part.alias("part")))
    )
    visits = places.select("vec_id", "curve", "query", F.inline(meetings))
    visits = visits.groupBy("vec_id").agg(F.collect_set(F.struct("curve", "query", "block", "part")).alias("visits"))
    grouped = own.select("vec_id", "embedding").join(visits, "vec_id").select("vec_id", "embedding", F.inline("visits"))

    def search(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        asked = table.column("query").to_numpy().astype(bool)
        x = table.column("embedding").combine_chunks().flatten().to_numpy().astype(float).reshape(len(ids), width)
        return found_table(x[asked], ids[asked], x[~asked], ids[~asked], k)

    return best_of(grouped.groupBy("curve", "block", "part").applyInArrow(search, "query_id long, vec_id long, score double"), k)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id % 20 = 0")
