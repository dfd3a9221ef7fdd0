"""Approximate nearest neighbour search by cosine similarity, using a k-means tree.

Each vector is assigned to a leaf of the tree, and leaves are packed into shards of bounded size.
A query traverses the tree in best-bin-first order and scans only the leaves it visits. The number
of visits is calibrated on a sample of the queries by increasing it until the target recall is met.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from ordermart.llm.batches import flatten_lists, make_batch_udf
from ordermart.llm.kmeans_tree import KMeansTree, fit_tree, rescale_rows, normalize_rows
from ordermart.llm.vectors import (
    QUERIES_PER_BLOCK,
    SHARD_ROWS,
    as_matrix,
    top_k_per_query,
    search_tiles,
    get_count_and_dimension,
    limit_duplicate_vectors,
    clean_vectors,
)
from ordermart.llm.workspace import Workspace, sample_rows
from ordermart.sources.inputs import create_local_dataframe
from ordermart.sources.storage import snapshot

VISIT_GROWTH_FACTOR = 1.05
QUERY_BATCH_SIZE = 256
# Rounding error in matrix products varies by position, but stays well below this tolerance.
COSINE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The result `rows`, the leaf `visits` per query, and the `recall` measured in calibration."""

    rows: DataFrame
    visits: int
    n_leaves: int
    recall: float


@dataclass(frozen=True)
class _IndexLayout:
    """The k-means tree, with the row count and shard range of each non-empty leaf."""

    tree: KMeansTree
    sizes: dict[int, int]
    shards: dict[int, range]

    def filled_bins(self, vector: pa.Array) -> Iterator[int]:
        unit_vector = normalize_rows(as_matrix(vector, self.tree.centres.shape[1]))[0]
        return (leaf for leaf in self.tree.best_bins(unit_vector) if leaf in self.sizes)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    tree_sample: int = 32_768,
    calibration_sample: int = 256,
    branching: int = 32,
    leaf_size: int = 48,
    shard_rows: int = SHARD_ROWS,
) -> NeighbourSearchResult:
    """Find the approximate `k` nearest (`vec_id`, `vector`) rows for each (`query_id`, `vector`).

    The result columns are `query_id`, `rank`, `vec_id` and `score`, the exact cosine similarity.
    Each query returns `k` rows if that many exist, excluding the row with its own id. Ties are
    broken by the smaller id. The tree is fitted on at most `tree_sample` rows but indexes all rows.
    Recall is measured against a full scan for at most `calibration_sample` queries.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null or
    non-finite component. Duplicate ids keep their greatest vector. Shorter vectors are zero-padded.
    Other columns are ignored, and empty input produces no rows.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    is_nonzero = "exists(vector, x -> x != 0)"
    with Workspace(vectors.sparkSession, "tree_search") as workspace:
        vectors = limit_duplicate_vectors(
            clean_vectors(vectors.where(is_nonzero), "vec_id"), k
        )
        vectors = workspace.save("vectors", vectors)
        queries = workspace.save(
            "queries", clean_vectors(queries.where(is_nonzero), "query_id")
        )
        (_, n_queries), dimensions = zip(
            get_count_and_dimension(vectors), get_count_and_dimension(queries)
        )

        sample = sample_rows(vectors, "vec_id", tree_sample).toArrow()["vector"]
        tree = fit_tree(
            normalize_rows(as_matrix(sample, max(dimensions))), branching, leaf_size
        )
        index, layout = _build_index(vectors, tree, shard_rows, workspace)

        sample_queries = workspace.save(
            "probes", sample_rows(queries, "query_id", calibration_sample)
        )
        ground_truth = _search_index(
            index, layout, sample_queries, calibration_sample, len(layout.sizes), k
        )
        visits, measured_recall = _calibrate_leaf_visits(
            layout, sample_queries.toArrow(), ground_truth.toArrow(), recall
        )
        neighbours = _search_index(index, layout, queries, n_queries, visits, k)
        result_df = snapshot(neighbours.select("query_id", "rank", "vec_id", "score"))
        return NeighbourSearchResult(
            result_df, visits, len(layout.sizes), measured_recall
        )


def _build_index(
    vectors: DataFrame, tree: KMeansTree, shard_rows: int, workspace: Workspace
) -> tuple[DataFrame, _IndexLayout]:
    """Assign each row a `leaf` and `shard`. Small leaves share a shard; large ones span several."""

    def assign_leaves(batch: pa.Array) -> pa.Array:
        return pa.array(
            tree.leaf_of(normalize_rows(as_matrix(batch, tree.centres.shape[1])))
        )

    index = workspace.save(
        "index",
        vectors.withColumn("leaf", make_batch_udf(assign_leaves, "int")("vector")),
    )
    # Safe to collect: the tree has fewer leaves than its training sample has rows.
    sizes = dict(sorted(index.groupBy("leaf").count().collect()))
    shards, row_offset = {}, 0
    for leaf, size in sizes.items():
        first_shard = row_offset // shard_rows
        shards[leaf] = range(first_shard, first_shard + math.ceil(size / shard_rows))
        row_offset += size
    shard_lookup = [
        (leaf, shard_range.start, len(shard_range))
        for leaf, shard_range in shards.items()
    ]
    shard_lookup = create_local_dataframe(
        workspace.spark,
        StructType.fromDDL("leaf int, first int, parts int"),
        shard_lookup,
    )
    shard_sql = "first + int(pmod(xxhash64(vec_id), parts)) AS shard"
    index = index.join(F.broadcast(shard_lookup), "leaf").selectExpr(
        "vec_id", "vector", "leaf", shard_sql
    )
    return index, _IndexLayout(tree, sizes, shards)


def _calibrate_leaf_visits(
    layout: _IndexLayout,
    sample_queries: pa.Table,
    ground_truth: pa.Table,
    target_recall: float,
) -> tuple:
    """Increase leaf visits until the sample meets `target_recall`; return the visits and recall."""
    leaves_by_query = defaultdict(list)
    for row in ground_truth.to_pylist():
        leaves_by_query[row["query_id"]].append(row["leaf"])
    required_visits = []
    for row, query_id in enumerate(sample_queries["query_id"].to_pylist()):
        visit_order = list(layout.filled_bins(sample_queries["vector"].slice(row, 1)))
        required_visits += [
            visit_order.index(leaf) + 1 for leaf in leaves_by_query[query_id]
        ]
    required_visits = np.array(required_visits or [1])
    visits = 1
    while (
        measured_recall := float(np.mean(required_visits <= visits))
    ) < target_recall:
        visits = math.ceil(visits * VISIT_GROWTH_FACTOR)
    return visits, measured_recall


def _search_index(
    index: DataFrame,
    layout: _IndexLayout,
    queries: DataFrame,
    n_queries: int,
    visits: int,
    k: int,
) -> DataFrame:
    route_ddl = "array<struct<first: int, last: int, leaves: array<int>>>"
    route_type = to_arrow_type(DataType.fromDDL(route_ddl))

    def route_query(vector: pa.Array) -> list[tuple]:
        """Return the leaves to visit, grouped by shard range."""
        by_shards, n_candidates = defaultdict(list), 0
        for visit, leaf in enumerate(layout.filled_bins(vector)):
            if visit >= visits and n_candidates > k:
                break
            n_candidates += layout.sizes[leaf]
            by_shards[layout.shards[leaf]].append(leaf)
        return [(shards[0], shards[-1], leaves) for shards, leaves in by_shards.items()]

    routes_udf = make_batch_udf(
        lambda batch: pa.array(
            (route_query(batch.slice(i, 1)) for i in range(len(batch))), route_type
        ),
        route_ddl,
    )
    # Set the partition count explicitly: queries are small in bytes but expensive to route.
    n_partitions = max(
        n_queries // QUERIES_PER_BLOCK,
        queries.sparkSession.sparkContext.defaultParallelism,
    )
    routed_queries = (
        queries.repartition(n_partitions, "query_id")
        .withColumn("routes", routes_udf("vector"))
        .selectExpr("query_id", "vector", "inline(routes)")
        .selectExpr(
            "query_id", "vector", "leaves", "explode(sequence(first, last)) AS shard"
        )
    )
    scan = partial(_scan_leaves, width=layout.tree.centres.shape[1], k=k)
    ddl = "query_id long, vec_id long, leaf int, score double"
    return top_k_per_query(search_tiles(index, routed_queries, n_queries, scan, ddl), k)


def _scan_leaves(stored: pa.Table, queries: pa.Table, width: int, k: int) -> pa.Table:
    """Return each query's top `k` rows, including ties, from the leaves it visits in one shard."""
    stored = stored.sort_by("leaf")
    ids = stored["vec_id"].to_numpy()
    leaves = stored["leaf"].to_numpy()
    column_names = ["query_id", "vec_id", "leaf", "score"]
    results = [pa.table([ids[:0], ids[:0], leaves[:0], np.zeros(0)], column_names)]
    if not len(ids):
        return results[0]

    vectors = rescale_rows(as_matrix(stored["vector"], width))
    unit_vectors = normalize_rows(vectors)
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = queries.slice(start, QUERY_BATCH_SIZE)
        query_ids = batch["query_id"].to_numpy()
        query_vectors = rescale_rows(as_matrix(batch["vector"], width))
        visited_leaves, offsets = flatten_lists(batch["leaves"])
        visit_query_idx = np.repeat(np.arange(len(batch)), np.diff(offsets))
        similarities = np.full((len(batch), len(ids)), -np.inf)
        for leaf in np.unique(visited_leaves):
            leaf_slice = slice(*np.searchsorted(leaves, [leaf, leaf + 1]))
            leaf_query_idx = visit_query_idx[visited_leaves == leaf]
            similarities[leaf_query_idx, leaf_slice] = (
                query_vectors[leaf_query_idx] @ unit_vectors[leaf_slice].T
            )
        similarities[query_ids[:, None] == ids] = -np.inf
        kth = max(len(ids) - k, 0)
        query_idx, vector_idx = np.nonzero(
            similarities > np.partition(similarities, kth)[:, [kth]] - COSINE_TOLERANCE
        )
        a = query_vectors[query_idx]
        b = vectors[vector_idx]
        score = (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))
        results.append(
            pa.table(
                [query_ids[query_idx], ids[vector_idx], leaves[vector_idx], score],
                column_names,
            )
        )
    return pa.concat_tables(results)
