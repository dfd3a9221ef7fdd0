"""Shared helpers for the two vector searches: input cleaning and tiled query execution."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import flatten_lists
from ordermart.operators.selection import top_n_per_group

# Approximate number of indexed rows and of queries that a task holds in memory at once.
SHARD_ROWS = 16_384
QUERIES_PER_BLOCK = 16_384


def is_finite(vector_column: str) -> Column:
    """Return whether the vector is non-null and all its components are finite numbers."""
    all_finite = F.forall(vector_column, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.coalesce(all_finite, F.lit(False))


def clean_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Drop null ids and invalid vectors, then deduplicate by id, keeping the greatest `vector`."""
    valid_df = df.filter(F.col(id_column).isNotNull() & is_finite("vector"))
    group_key = F.col(id_column).cast("long").alias(id_column)
    return valid_df.groupBy(group_key).agg(F.max("vector").alias("vector"))


def limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the `k` + 1 smallest ids in each group of identical vectors.

    Only these can appear in a top-`k` result, since ties are broken by the smaller id and a query
    excludes its own row.
    """
    return top_n_per_group(vectors, ["vector"], ["vec_id"], k + 1, "copy").drop("copy")


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension (at least 1)."""
    return tuple(
        vectors.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first()
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert the vectors to a matrix of doubles, zero-padding each row to `width`."""
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def search_tiles(
    index: DataFrame,
    queries: DataFrame,
    n_queries: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    ddl: str,
) -> DataFrame:
    """Apply `search_fn` to each pair of an index `shard` and a block of queries routed to it."""
    n_blocks = max(1, math.ceil(n_queries / QUERIES_PER_BLOCK))
    index = index.withColumn("block", F.expr(f"explode(sequence(0, {n_blocks - 1}))"))
    queries = queries.withColumn(
        "block", F.expr(f"int(pmod(xxhash64(query_id), {n_blocks}))")
    )
    tiles = index.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
    return tiles.applyInArrow(
        lambda shard, query_block: search_fn(shard, query_block), ddl
    )


def top_k_per_query(scored_df: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` rows by score with a `rank`, breaking ties by lower `vec_id`."""
    return top_n_per_group(
        scored_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
