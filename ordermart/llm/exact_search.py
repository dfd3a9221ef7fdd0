"""Exact top-k inner product search using a vector-approximation file (VA-file).

Each vector component is quantized to a one-byte grid cell index. Scanning these approximations
gives lower and upper bounds on every score and prunes nearly all rows. The remaining candidates are
scored exactly, highest upper bound first, until no unscored row can enter the top k. See Weber,
Schek and Blott, "A Quantitative Analysis and Performance Study for Similarity-Search Methods in
High-Dimensional Spaces" (1998); their minimum distance corresponds to the maximum score here.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import flatten_bytes, make_batch_udf
from ordermart.llm.vectors import (
    SHARD_ROWS,
    as_matrix,
    top_k_per_query,
    search_tiles,
    get_count_and_dimension,
    limit_duplicate_vectors,
    clean_vectors,
)
from ordermart.llm.workspace import Workspace, sample_rows
from ordermart.sources.storage import snapshot

CELLS_PER_DIMENSION = 256
QUERY_BATCH_SIZE = 64
# Exceeds the floating-point error of any bound, relative to the largest possible score.
ROUNDING_MARGIN = 1e-11


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    grid_sample: int = 10_000,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Find the top `k` (`vec_id`, `vector`) rows by inner product for each (`query_id`, `vector`).

    Returns `query_id`, `rank`, `vec_id` and `score`. Ties go to the smaller id, and a query never
    matches the row with its own id. Integer vectors are scored exactly in 64-bit arithmetic. The
    grid is fitted on at most `grid_sample` rows, which affects performance but not the result.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate
    ids are deduplicated, keeping the greatest vector. Short vectors are zero-padded. Other columns
    are ignored, and empty input returns no rows.
    """
    with Workspace(vectors.sparkSession, "exact_search") as workspace:
        vectors = workspace.save(
            "vectors", limit_duplicate_vectors(clean_vectors(vectors, "vec_id"), k)
        )
        queries = workspace.save("queries", clean_vectors(queries, "query_id"))
        (n_vectors, n_queries), widths = zip(
            get_count_and_dimension(vectors), get_count_and_dimension(queries)
        )
        boundaries = compute_grid_boundaries(vectors, max(widths), grid_sample)

        n_shards = max(1, math.ceil(n_vectors / shard_rows))
        shard = F.expr(f"int(pmod(xxhash64(vec_id), {n_shards}))")
        cells = workspace.save(
            "cells", quantize_vectors(vectors, boundaries).withColumn("shard", shard)
        )
        shard_queries = queries.withColumn(
            "shard", F.expr(f"explode(sequence(0, {n_shards - 1}))")
        )
        schema = "query_id long, vec_id long, most double"
        matches = search_tiles(
            cells,
            shard_queries,
            n_queries,
            partial(scan_cells, marks=boundaries, k=k),
            schema,
        )
        rank_expr = (
            "row_number() OVER (PARTITION BY query_id ORDER BY most DESC, vec_id)"
        )
        candidates = workspace.save(
            "candidates", matches.withColumn("place", F.expr(rank_expr))
        )
        top_k = _refine_candidates(candidates, vectors, queries, k, workspace)
        return snapshot(top_k.select("query_id", "rank", "vec_id", "score"))


def compute_grid_boundaries(
    vectors: DataFrame, width: int, sample_size: int
) -> np.ndarray:
    """Compute equal-frequency cell boundaries for each dimension from a sample of vectors."""
    sample = as_matrix(
        sample_rows(vectors, "vec_id", sample_size).toArrow()["vector"], width
    )
    if not len(sample):
        return np.zeros((width, CELLS_PER_DIMENSION - 1))
    return np.quantile(
        sample, np.arange(1, CELLS_PER_DIMENSION) / CELLS_PER_DIMENSION, axis=0
    ).T


def quantize_vectors(vectors: DataFrame, marks: np.ndarray) -> DataFrame:
    """Quantize each vector into `cells` using the grid boundaries in `marks`.

    `reach` is the vector's largest absolute component, which bounds the outermost cells.
    """

    def quantize_batch(batch: pa.Array) -> pa.Array:
        matrix = as_matrix(batch, len(marks))
        cells = [
            np.searchsorted(edges, values, "right")
            for edges, values in zip(marks, matrix.T)
        ]
        packed = pa.array(
            map(bytes, np.column_stack(cells).astype(np.uint8)), pa.binary()
        )
        return pa.StructArray.from_arrays(
            [packed, np.abs(matrix).max(1)], ["cells", "reach"]
        )

    quantized = make_batch_udf(quantize_batch, "struct<cells: binary, reach: double>")(
        "vector"
    )
    return vectors.select("vec_id", quantized.alias("cell")).select("vec_id", "cell.*")


def scan_cells(
    stored: pa.Table, queries: pa.Table, marks: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top-k candidates in one shard, with their score upper bound as `most`."""
    stored = stored.sort_by("vec_id")
    ids = stored["vec_id"].to_numpy()
    max_abs = stored["reach"].to_numpy()
    query_ids = queries["query_id"].to_numpy()
    results = [
        pa.table({"query_id": query_ids[:0], "vec_id": ids[:0], "most": max_abs[:0]})
    ]
    if not len(ids):
        return results[0]

    width = len(marks)
    cells = (
        flatten_bytes(stored["cells"].combine_chunks())[0]
        .reshape(-1, width)
        .astype(np.intp)
    )
    boundaries = np.pad(marks, ((0, 0), (1, 1)), constant_values=(-np.inf, np.inf))
    low = np.maximum(boundaries[np.arange(width), cells], -max_abs[:, None])
    high = np.minimum(boundaries[np.arange(width), cells + 1], max_abs[:, None])
    center = (high + low) / 2
    radius = (high - low) / 2 + ROUNDING_MARGIN * max_abs[:, None]

    for start in range(0, len(query_ids), QUERY_BATCH_SIZE):
        query_batch = as_matrix(queries["vector"].slice(start, QUERY_BATCH_SIZE), width)
        not_self = query_ids[start : start + QUERY_BATCH_SIZE, None] != ids
        estimate = query_batch @ center.T
        error = np.abs(query_batch) @ radius.T
        lower = np.where(not_self, estimate - error, -np.inf)
        upper = estimate + error
        kth = max(len(ids) - k, 0)
        threshold = np.partition(lower, kth)[:, [kth]]
        # Prune a row that can at best tie if `k` smaller ids are guaranteed to reach the threshold.
        may_win_tie = (upper == threshold) & (
            np.cumsum(lower >= threshold, axis=1) <= k
        )
        query_idx, row_idx = np.nonzero(not_self & ((upper > threshold) | may_win_tie))
        columns = [
            query_ids[start + query_idx],
            ids[row_idx],
            upper[query_idx, row_idx],
        ]
        results.append(pa.table(columns, results[0].column_names))
    return pa.concat_tables(results)


def _refine_candidates(
    candidates: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    workspace: Workspace,
) -> DataFrame:
    """Score candidates in growing batches until none of the rest can enter a query's top `k`."""
    limit = 2 * k
    scored = _compute_exact_scores(
        candidates.filter(f"place <= {limit}"), vectors, queries
    )
    while True:
        top_k = workspace.save(f"best_of_{limit}", top_k_per_query(scored, k))
        kth_scores = top_k.filter(f"rank = {k}").select("query_id", "score")
        unscored = candidates.filter(f"place > {limit}").join(kth_scores, "query_id")
        limit *= 4
        batch = unscored.filter(f"most >= score AND place <= {limit}")
        if batch.isEmpty():
            return top_k
        scored = top_k.drop("rank").unionByName(
            _compute_exact_scores(batch, vectors, queries)
        )


def _compute_exact_scores(
    pairs: DataFrame, vectors: DataFrame, queries: DataFrame
) -> DataFrame:
    is_integral = all("int" in dict(df.dtypes)["vector"] for df in (vectors, queries))
    sql_type = "bigint" if is_integral else "double"
    products = f"zip_with(asked, vector, (a, b) -> nvl({sql_type}(a) * b, 0))"
    return (
        pairs.join(queries.withColumnRenamed("vector", "asked"), "query_id")
        .join(vectors, "vec_id")
        .selectExpr(
            "query_id",
            "vec_id",
            f"aggregate({products}, {sql_type}(0), (s, p) -> s + p) AS score",
        )
    )
