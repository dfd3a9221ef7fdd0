"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm import jobs
from ordermart.llm.jaccard_join import drop_near_duplicates, jaccard_join
from ordermart.llm.job_sql import SIMILAR_DOCUMENTS_SQL
from ordermart.llm.voronoi import (
    LinkRule,
    SetCollection,
    self_join_region,
    links_to_table,
)
from tests.llm.corpus import generate_words, generate_prose, query_duckdb_rows
from tests.support import assert_rows_equal, make_df, collect_rows


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def all_links(sets: dict, threshold: str) -> list[tuple]:
    return [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(sorted(sets.items()), 2)
        if x and len(x & y) >= Fraction(threshold) * len(x | y)
    ]


def reference_components(ids, links) -> dict:
    components = {i: i for i in ids}
    for a, b, *_ in links:
        if len(to_merge := {components[a], components[b]}) > 1:
            components = {
                i: min(to_merge) if label in to_merge else label
                for i, label in components.items()
            }
    return components


def make_near_duplicate_documents() -> list[tuple]:
    """Build a long chain of shifted texts, dense and sparse clusters, and shared-prefix texts."""
    rng = random.Random(1)
    chain_words = generate_words(200, 1)
    base_words = generate_words(90, 2)
    texts = [chain_words[start : start + 60] for start in range(0, 140, 2)]
    for n_edits in [1] * 50 + [2, 3, 4] * 12:
        positions = rng.sample(range(90), n_edits)
        texts.append(
            [
                f"new{len(texts)}" if i in positions else word
                for i, word in enumerate(base_words)
            ]
        )
    texts += [base_words[:20] + generate_words(n % 7, n) for n in range(25)]
    return list(zip(rng.sample(range(10**6), len(texts)), map(" ".join, texts)))


def test_similar_documents_match_reference_sql(spark, sample_dir):
    expected = query_duckdb_rows(sample_dir, "documents", SIMILAR_DOCUMENTS_SQL)
    assert_rows_equal(jobs.similar_documents(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "complete, task_shingles", [(True, 10**6), (True, 1200), (False, 900)]
)
def test_join_matches_brute_force_across_task_sizes(spark, complete, task_shingles):
    docs = make_near_duplicate_documents()
    sets = {doc_id: shingles(text, 3) for doc_id, text in docs}
    links = all_links(sets, "0.8")
    df = make_df(spark, "doc_id long, text string", docs)
    result = jaccard_join(df, 3, 0.8, complete, task_shingles)
    assert_rows_equal(
        result.documents.select("doc_id", "component_id"),
        reference_components(sets, links).items(),
    )
    duplicate_ids = {b for _, b, similarity in links if similarity == 1}
    expected_links = {link for link in links if not duplicate_ids & set(link[:2])}
    if complete:
        assert_rows_equal(result.links, expected_links)
    else:
        assert set(collect_rows(result.links)) < expected_links


@pytest.mark.parametrize("seed", range(20))
def test_region_self_join_matches_brute_force(seed):
    rng = random.Random(seed)
    starts = [rng.randrange(60) for _ in range(150)]
    sets = {
        i: {*range(start, start + 20), rng.randrange(99)}
        for i, start in enumerate(starts)
    }
    is_home = np.array([rng.random() < 0.8 for _ in sets])
    set_array = pa.array(map(list, sets.values()))
    expected_links = [
        link for link in all_links(sets, "0.8") if is_home[link[0]] or is_home[link[1]]
    ]

    def run_self_join(is_home: np.ndarray, complete: bool) -> list[tuple]:
        links = self_join_region(
            SetCollection(set_array), is_home, LinkRule(Fraction("0.8"), complete)
        )
        rows = links_to_table(links, np.arange(150)).to_pylist()
        return sorted(
            (*sorted([row["a"], row["b"]]), row["similarity"]) for row in rows
        )

    assert run_self_join(is_home, complete=True) == expected_links
    spanning_links = run_self_join(np.ones(150, bool), complete=False)
    assert reference_components(sets, spanning_links) == reference_components(
        sets, all_links(sets, "0.8")
    )
    assert len(spanning_links) < 150


def odd_documents(spark):
    words = generate_words(14, 3)
    long_text = generate_prose(40_000, 4)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One two"),
        (5, "one\tTWO"),
        (6, "É"),
        (7, "é"),
    ]
    rows += [
        (8, " ".join(words)),
        (9, " ".join(words[:12])),
        (10, " ".join(words[:10])),
    ]
    rows += [(11, long_text + " more"), (12, long_text), (13, long_text[:100_000])]
    rows += [(4, "One two"), (5, "one\tTWO"), (None, "one two")]
    df = make_df(spark, "doc_id long, text string", rows)
    return df.selectExpr("*", "1 AS row_key", "2 AS size")


def test_handles_edge_case_rows_with_broadcast_disabled(no_broadcast, monkeypatch):
    monkeypatch.setattr("ordermart.llm.workspace.BROADCAST_VALUES", -1)
    actual = jaccard_join(odd_documents(no_broadcast)).documents
    expected = {i: i for i in range(1, 14)} | {5: 4, 9: 8, 12: 11}
    assert_rows_equal(
        actual.select("doc_id", "component_id"), [*expected.items(), (4, 4), (5, 4)]
    )
    shingle_counts = dict(collect_rows(actual.select("doc_id", "n_shingles")))
    assert [shingle_counts[i] for i in (1, 2, 3, 4, 8, 9)] == [0, 0, 0, 1, 10, 8]


def test_deduplication_keeps_one_row_per_component(spark):
    deduplicated_df = drop_near_duplicates(odd_documents(spark)).select(
        "doc_id", "row_key", "size"
    )
    assert_rows_equal(
        deduplicated_df, [(i, 1, 2) for i in (1, 2, 3, 4, 6, 7, 8, 10, 11, 13, None)]
    )


def test_handles_empty_input(spark):
    result = jaccard_join(make_df(spark, "doc_id long, text string", []))
    assert collect_rows(result.documents) == collect_rows(result.links) == []
