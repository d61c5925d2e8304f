"""Nearest neighbours by randomly rotated one-bit codes.

A vector's direction is projected onto random orthogonal directions, of which
only the signs are kept. Together with one correction scalar a vector they give
an unbiased estimate of its inner product with any query, and a bound on the
estimate's error. Rows whose bound allows them among the nearest are compared
exactly; the others never are.

All rows are searched, in blocks: queries meet a block's codes as one matrix
product. A block keeps its own nearest rows, and the blocks' results are merged.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shroud.llm.tables import ship_package, table

#: Signs kept of a vector, or as many as it has components if that is more.
CODE_BITS = 512
#: Standard errors of the estimate that the bound allows for.
ERROR_MARGIN = 3.0
#: Rows of a block, and queries that meet it at a time.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 2_000


@lru_cache(maxsize=4)
def directions(dimension: int) -> np.ndarray:
    """Random orthogonal directions, stacked until there are enough; the same everywhere."""
    random = np.random.default_rng(7)
    stacks = -(-CODE_BITS // dimension)
    return np.hstack([np.linalg.qr(random.standard_normal((dimension, dimension)))[0] for _ in range(stacks)])


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, norms, and the correction: how well the signs match the direction."""
    largest = np.abs(vectors).max(axis=1)[:, None]  # squares of very small or large components aren't numbers
    lengths = np.linalg.norm(vectors / largest, axis=1)
    norms = lengths * largest[:, 0]
    rotated = (vectors / largest / lengths[:, None]) @ directions(vectors.shape[1])
    return np.packbits(rotated > 0, axis=1), norms, np.abs(rotated).sum(axis=1)


def candidates(
    queries: np.ndarray, codes: np.ndarray, norms: np.ndarray, match: np.ndarray, nearest: int
) -> list[np.ndarray]:
    """For each query, the rows that can be among the ``nearest``, by estimates and their bounds."""
    dimension = queries.shape[1]
    turned = queries @ directions(dimension)
    bits = turned.shape[1]
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    # The sign vector's scalar product with the row's own direction is ``match``.
    estimate = (turned.astype(np.float32) @ signs.T) / match * norms
    stacks = bits / dimension
    spread = np.sqrt(np.maximum(bits * stacks / match**2 - 1, 0) / max(bits - 1, 1))
    error = ERROR_MARGIN * np.linalg.norm(queries, axis=1)[:, None] * norms * spread
    far = norms**2 - 2 * estimate
    out = []
    for centre, width in zip(far, 2 * error, strict=True):
        worst = centre + width
        limit = np.partition(worst, nearest - 1)[nearest - 1] if len(worst) > nearest else np.inf
        out.append(np.flatnonzero(~(centre - width > limit)))  # rows without a bound stay
    return out


def search_block(rows: pa.Table, queries: pa.Table, nearest: int) -> pa.Table:
    """The nearest rows of one block for each query, by exact distance and then smaller id."""
    matrix = lambda t: np.array(t["vector"].combine_chunks().flatten()).reshape(t.num_rows, -1)
    vectors, ids = matrix(rows), rows["id"].to_numpy()
    wanted, names = matrix(queries), queries["id"].to_numpy()
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    codes, norms, match = one_bit_codes(vectors)
    for start in range(0, len(wanted), 256):
        some = wanted[start : start + 256]
        # One more than asked for, since a query may find itself.
        for name, query, near in zip(names[start:], some, candidates(some, codes, norms, match, nearest + 1)):
            near = near[ids[near] != name]
            distance = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], distance))[:nearest]
            found.append((np.full(len(best), name), ids[near][best], distance[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "id", "score"])


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows that can be searched as ``id, vector``: no null, zero or non-finite vectors and no null ids."""
    values = F.col("vector")
    return vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull()
        & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        & F.exists(values, lambda x: x != 0)
    )


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, nearest: int = 10, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``nearest`` rows of each query as ``query_id, rank, id, score`` (Euclidean distance).

    Rows with the query's own id don't count. Vectors are only compared with
    those of their own length; null, zero and non-finite ones take no part.
    """
    ship_package(rows.sparkSession)
    points = usable(rows, key, vector).withColumn("size", F.size("vector"))
    asked = usable(queries, key, vector).withColumn("size", F.size("vector"))
    n_blocks = lambda per: F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / per)).cast("int")
    sizes = points.groupBy("size").agg(n_blocks(BLOCK_ROWS).alias("row_blocks"))
    sizes = sizes.join(asked.groupBy("size").agg(n_blocks(BLOCK_QUERIES).alias("query_blocks")), "size")
    spread = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    keys = ["size", "row_block", "query_block"]
    # Each block of rows meets each block of the stated queries once.
    left = points.join(sizes, "size").withColumn("row_block", spread("row_blocks")).withColumn("query_block", every("query_blocks"))
    right = asked.join(sizes, "size").withColumn("query_block", spread("query_blocks")).withColumn("row_block", every("row_blocks"))
    near = (
        left.select(*keys, "id", "vector")
        .groupBy(*keys)
        .cogroup(right.select(*keys, "id", "vector").groupBy(*keys))
        .applyInArrow(lambda r, q: search_block(r, q, nearest), "query_id long, id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return near.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= nearest)


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector among all others."""
    vectors = table(spark, base_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % 100 == 0)
    return nearest_neighbours(vectors, queries).withColumnRenamed("id", "vec_id")
