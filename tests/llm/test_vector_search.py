"""Test exact and approximate vector search against a brute-force baseline."""

import math

import numpy as np
import pytest

from ordermart.llm import jobs
from ordermart.llm.exact_search import (
    quantize_vectors,
    exact_top_k,
    compute_grid_boundaries,
    scan_cells,
)
from ordermart.llm.job_sql import TOP_INNER_PRODUCTS_SQL
from ordermart.llm.kmeans_tree import fit_tree, normalize_rows
from ordermart.llm.tree_search import find_nearest_neighbours
from tests.llm.corpus import query_duckdb_rows, read_table_rows
from tests.support import assert_rows_equal, make_df, collect_rows

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [math.inf]),
    (None, [1.0]),
]


def inner_product(a, b):
    return sum(x * y for x, y in zip(a, b))


def cosine_similarity(a, b):
    return inner_product(a, b) / math.sqrt(inner_product(a, a) * inner_product(b, b))


def brute_force_top_k(vectors: dict, step: int, k: int, score_fn) -> list[tuple]:
    results = []
    for query_id in (i for i in vectors if i % step == 0):
        scored = sorted(
            (-score_fn(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return results


def make_vectors_and_queries(
    spark, rows: list[tuple], step: int, element_type: str = "double"
) -> tuple:
    vectors = make_df(spark, f"vec_id long, vector array<{element_type}>", rows)
    vectors = vectors.selectExpr("*", "'x' AS score", "'x' AS shard", "'x' AS leaf")
    return vectors, vectors.filter(f"vec_id % {step} = 0").withColumnRenamed(
        "vec_id", "query_id"
    )


def test_top_inner_products_match_reference_sql(spark, sample_dir):
    expected = query_duckdb_rows(sample_dir, "embeddings", TOP_INNER_PRODUCTS_SQL)
    assert_rows_equal(jobs.top_inner_products(spark, sample_dir), expected)


@pytest.mark.parametrize("grid_sample", [2, 10_000])
def test_exact_search_with_ties_duplicates_and_outliers(spark, grid_sample):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-3, 4, (300, 5)).tolist())
    )
    vectors |= {i: [3, 3, 3, 3, 3] for i in range(1, 300, 3)}
    vectors |= {0: [0] * 5, 20: [], 30: [2], 50: [10**9, -(10**9), 1, 1, 1, 7]}
    rows = [
        *vectors.items(),
        (8, vectors[8]),
        (900, None),
        (910, [1, None]),
        (None, [9] * 5),
    ]
    result = exact_top_k(
        *make_vectors_and_queries(spark, rows, 10, "long"),
        4,
        grid_sample,
        shard_rows=70,
    )
    assert_rows_equal(result, brute_force_top_k(vectors, 10, 4, inner_product))


def test_cell_scan_prunes_most_candidates(spark):
    matrix = np.random.default_rng(2).normal(size=(3000, 32))
    vectors, queries = make_vectors_and_queries(
        spark, list(enumerate(matrix.tolist())), 300
    )
    boundaries = compute_grid_boundaries(vectors, 32, 1000)
    cells = quantize_vectors(vectors, boundaries).toArrow()
    assert (
        10 * 10 <= len(scan_cells(cells, queries.toArrow(), boundaries, 10)) < 10 * 40
    )


def test_searches_return_all_candidates_when_fewer_than_k(spark):
    vectors = {0: [1.0, 0.5], 1: [-2.0, 0.25], 2: [4.0]}
    rows = [*vectors.items(), (1, vectors[1]), *INVALID_VECTORS]
    assert_rows_equal(
        exact_top_k(*make_vectors_and_queries(spark, rows, 1)),
        brute_force_top_k(vectors, 1, 10, inner_product),
    )
    result = find_nearest_neighbours(
        *make_vectors_and_queries(spark, [*rows, (5, [0.0, 0.0]), (6, [])], 1),
        leaf_size=1,
    )
    assert_rows_equal(
        result.rows,
        brute_force_top_k(vectors, 1, 5, cosine_similarity),
        inexact=["score"],
    )


def test_searches_handle_empty_table(spark):
    assert collect_rows(exact_top_k(*make_vectors_and_queries(spark, [], 1))) == []
    assert (
        collect_rows(
            find_nearest_neighbours(*make_vectors_and_queries(spark, [], 1)).rows
        )
        == []
    )


def test_cosine_neighbours_meet_recall_target(spark, sample_dir):
    vectors = dict(read_table_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    ground_truth = {
        (query_id, i)
        for query_id, _, i, _ in brute_force_top_k(vectors, 50, 5, cosine_similarity)
    }
    rows = sorted(collect_rows(jobs.cosine_neighbours(spark, sample_dir)))
    assert len(rows) == len(ground_truth)
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        s == pytest.approx(cosine_similarity(vectors[q], vectors[i]), abs=1e-14)
        for q, _, i, s in rows
    )
    assert sum(
        (query_id, i) in ground_truth for query_id, _, i, _ in rows
    ) >= 0.9 * len(ground_truth)


def test_recall_holds_out_of_sample_with_few_leaf_visits(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 12))
    unit_vectors = normalize_rows(
        centres[np.arange(4000) % 30] + rng.normal(0, 0.4, (4000, 12))
    )
    options = {
        "tree_sample": 1500,
        "calibration_sample": 100,
        "leaf_size": 16,
        "shard_rows": 500,
    }
    result = find_nearest_neighbours(
        *make_vectors_and_queries(spark, list(enumerate(unit_vectors.tolist())), 7),
        **options,
    )
    ground_truth = np.argsort(-(unit_vectors[::7] @ unit_vectors.T))[:, 1:6]
    assert (
        np.mean(
            [
                i in ground_truth[query_id // 7]
                for query_id, _, i, _ in collect_rows(result.rows)
            ]
        )
        >= 0.9
    )
    assert result.recall >= 0.95 and result.visits < result.n_leaves / 5


def test_large_leaf_is_sharded_and_ties_are_broken_by_id(spark):
    vectors = dict(enumerate(np.random.default_rng(4).normal(size=(300, 6)).tolist()))
    vectors |= {i: vectors[0] for i in range(0, 300, 3)}
    vectors_df, queries_df = make_vectors_and_queries(spark, list(vectors.items()), 10)
    result = find_nearest_neighbours(
        vectors_df, queries_df, tree_sample=5, shard_rows=40
    )
    assert_rows_equal(
        result.rows,
        brute_force_top_k(vectors, 10, 5, cosine_similarity),
        inexact=["score"],
    )


def test_tree_traversal_visits_every_leaf_once():
    unit_vectors = normalize_rows(np.random.default_rng(5).normal(size=(500, 4)))
    tree = fit_tree(
        np.vstack([unit_vectors, unit_vectors[[0] * 99]]), branching=3, leaf_size=10
    )
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert (
        sorted(tree.best_bins(unit_vectors[0]))
        == leaves
        == sorted(set(tree.leaf_of(unit_vectors)))
    )
