"""Tests for the generic operators on skewed data, where one key has at least a third of the rows."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ordermart.analytics.accounts import linked_customer_accounts
from ordermart.analytics.history import profile_versions
from ordermart.assistant.traces import trace_tree_rollup
from ordermart.operators import graphs
from ordermart.operators.expectations import Expectation, expect_or_drop
from ordermart.operators.joins import SKEW_SAMPLE_ROWS, left_join_lookup, hot_keys
from ordermart.operators.ordered import (
    with_exclusive_running_total,
    with_previous_value,
)
from ordermart.operators.selection import top_n_per_group
from ordermart.operators.stacking import union_numbered_results
from ordermart.schemas import RAW_PROFILES, TRACE_SPANS
from ordermart.sources.inputs import read_input
from tests.support import (
    assert_rows_equal,
    make_df,
    read_input_records,
    get_executed_plan,
    run_duckdb_statement,
)


def test_lookup_join_salts_hot_and_null_keys(no_broadcast):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    facts = no_broadcast.range(30_000).selectExpr("id", key_expr)
    lookup = no_broadcast.range(20_000).selectExpr("id AS key", "-id AS value")
    assert hot_keys(facts, "key") == [7]

    enriched = left_join_lookup(facts, lookup, "key", spread_by="id")
    assert enriched.count() == 30_000
    assert enriched.filter(
        "value IS DISTINCT FROM IF(key < 20000, -key, NULL)"
    ).isEmpty()
    plan = get_executed_plan(enriched)
    assert (
        plan.count("Range (")
        == len(re.findall(r"hashpartitioning\(key#\w+, _salt", plan))
        == 2
    )


def test_skew_sampling_of_plain_scan_skips_later_partitions(no_broadcast):
    key_expr = (
        f"IF(id < {4 * SKEW_SAMPLE_ROWS}, 7L, raise_error('read too far')) AS key"
    )
    facts = no_broadcast.range(16 * SKEW_SAMPLE_ROWS, numPartitions=4).selectExpr(
        key_expr
    )
    lookup = no_broadcast.range(10).selectExpr("id AS key", "-id AS value")
    plan = get_executed_plan(left_join_lookup(facts, lookup, "key", plain_scan=True))
    assert re.search(r"key#\w+ = 7", plan) and "Coalesce" not in plan


def test_non_broadcast_lookup_join_works_without_hot_keys(no_broadcast):
    facts = make_df(no_broadcast, "key string", [("a",), ("b",), (None,)])
    lookup = make_df(no_broadcast, "key string, value int", [("a", 1), (None, 2)])
    assert_rows_equal(
        left_join_lookup(facts, lookup, "key"), [("a", 1), ("b", None), (None, None)]
    )


@pytest.mark.parametrize("block", [None, "place div 7"])
def test_running_total_and_lag_match_with_and_without_blocks(spark, block):
    rng = Random(1)
    choice = rng.choice
    rows = [
        (choice(["a", "a", "b", None]), position, choice([1, 5, None]))
        for position in range(200)
    ]
    expected, totals, previous = [], Counter(), {}
    for key, position, value in rows:
        expected.append((key, position, value, totals[key], previous.get(key)))
        totals[key] += value or 0
        previous[key] = value

    df = make_df(spark, "key string, place int, value int", rng.sample(rows, len(rows)))
    df = with_exclusive_running_total(df, "total", "value", ["key"], "place", block)
    assert_rows_equal(
        with_previous_value(df, "previous", "value", ["key"], "place", block), expected
    )


def test_profile_history_matches_reference_for_skewed_customers(spark, data_dir):
    versions = profile_versions(
        read_input(spark, data_dir, RAW_PROFILES), versions_per_task=3
    )
    expected = run_duckdb_statement(data_dir, "customer_profile_history").to_pylist()
    assert_rows_equal(versions, (row.values() for row in expected))


@pytest.mark.parametrize("limit, n", [(3, 3), (1500, 1500), ("wanted", 7)])
def test_top_n_per_group(spark, limit, n):
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "id % 2 AS key", "id", "7 AS wanted"
    )
    top_n = top_n_per_group(df, ["key"], [F.desc("id")], limit, "place").drop("wanted")
    assert_rows_equal(
        top_n, [(k, 20_000 + k - 2 * p, p) for k in (0, 1) for p in range(1, n + 1)]
    )


def test_null_condition_fails_expectation(spark):
    observation = Observation()
    df = make_df(spark, "n int", [(1,), (0,), (None,)])
    assert_rows_equal(
        expect_or_drop(df, Expectation("positive", "n > 0"), observation), [(1,)]
    )
    assert observation.get == {"rows_kept": 1, "rows_dropped": 2}


def test_union_widens_numeric_types_and_casts_other_conflicts_to_string(spark):
    first = spark.sql("SELECT 1 AS n, 'ALL' AS month")
    second = spark.sql("SELECT DATE '2025-01-01' AS month, true AS extra, 2.5D AS n")
    expected = [(1, 1.0, "ALL", None), (2, 2.5, "2025-01-01", True)]
    assert_rows_equal(union_numbered_results([first, second]), expected)


def reference_components(edges):
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


@pytest.mark.parametrize("shape", ["shuffled chain", "tangle", "star", "nothing"])
def test_connected_components(spark, shape):
    rng = Random(2)
    nodes = rng.sample(range(300), 300)
    edges = {
        "shuffled chain": list(zip(nodes, nodes[1:])),
        "tangle": [tuple(rng.sample(nodes, 2)) for _ in range(200)] * 2,
        "star": [(300, node) for node in nodes],
        "nothing": [],
    }[shape]
    components = graphs.connected_components(make_df(spark, "a int, b int", edges))
    assert_rows_equal(components, reference_components(edges).items())


def test_linked_customer_accounts(spark, data_dir):
    emails = defaultdict(set)
    for profile in read_input_records(data_dir, RAW_PROFILES):
        email = (profile["email"] or "").lower().strip(" ")
        if profile["customer_id"] is not None:
            emails[profile["customer_id"]] |= {email} if "@" in email[1:-1] else set()
    components = reference_components(
        ((0, c), (1, email)) for c, addresses in emails.items() for email in addresses
    )
    groups = {
        customer: components.get((0, customer), (0, customer))[1] for customer in emails
    }
    sizes = Counter(groups.values())
    n_emails = Counter(
        group for (node_type, _), (_, group) in components.items() if node_type == 1
    )
    expected = [(customer, g, sizes[g], n_emails[g]) for customer, g in groups.items()]
    assert_rows_equal(linked_customer_accounts(spark, data_dir), expected)


def expected_trees(data_dir):
    spans = {
        span["span_id"]: span for span in read_input_records(data_dir, TRACE_SPANS)
    }
    positions = {}
    sizes = Counter()
    tokens = Counter()
    for span_id, span in spans.items():
        path = [span_id]
        while (
            parent := spans[path[-1]]["parent_span_id"]
        ) in spans and parent not in path:
            path.append(parent)
        if parent not in path:
            positions[span_id] = path[-1], len(path) - 1, parent is not None
            sizes.update(path)
            span_tokens = sum(filter(None, (span["token_usage"] or {}).values()))
            tokens.update(dict.fromkeys(path, span_tokens))
    return [
        (span_id, *position, sizes[span_id], tokens[span_id])
        for span_id, position in positions.items()
    ]


def test_trace_tree_rollup(spark, data_dir):
    assert_rows_equal(trace_tree_rollup(spark, data_dir), expected_trees(data_dir))


def test_trace_tree_rollup_without_broadcasts(no_broadcast, odd_dir, monkeypatch):
    monkeypatch.setattr(graphs, "BROADCAST_ROWS", 0)
    assert_rows_equal(trace_tree_rollup(no_broadcast, odd_dir), expected_trees(odd_dir))
