"""Tests that batch replay of logged requests matches answering each request individually."""

import json
import re
from datetime import datetime

from ordermart.assistant import replay
from ordermart.plans.mart import Mart
from ordermart.schemas import CUSTOMER_SUMMARY, FCT_ORDERS, RAW_ORDERS, RAW_PROFILES
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_df,
    get_executed_plan,
    count_shuffled_rows,
    run_duckdb_statement,
    write_table,
)

JANUARY = datetime(2025, 1, 1)
FEBRUARY = datetime(2025, 2, 1)


def parse_tool_requests(data_dir, tool_name, arg_names):
    """Yield the key and filter lists of each call to the tool. Filters are None if invalid."""
    for message_id, calls in brute_force.read_calls_by_message(data_dir).items():
        for call in (call for call in calls if call["tool_name"] == tool_name):
            args = brute_force.parse_strict_json(call["args_json"])
            filters = (
                [args.get(name) for name in arg_names]
                if isinstance(args, dict)
                else [...]
            )
            filters = [[] if values is None else values for values in filters]
            is_valid = all(
                type(vs) is list and all(type(v) is str for v in vs) for vs in filters
            )
            yield (message_id, call["call_no"]), filters if is_valid else None


def test_regional_requests(spark, data_dir):
    regional = run_duckdb_statement(data_dir, "regional_aov_history").to_pylist()
    expected = [
        (*key, *row.values())
        for key, filters in parse_tool_requests(
            data_dir, replay.REGIONAL_TOOL, ["countries", "months"]
        )
        if filters
        for row in regional
        if row["country"] in (filters[0] or [row["country"]])
        and row["order_month"] in (filters[1] or [row["order_month"]])
    ]
    assert_rows_equal(replay.replay_regional_requests(spark, data_dir), expected)


def expected_customer_answers(data_dir):
    """Yield each customer call's key, filter sets (None if invalid) and expected rows."""
    monthly = run_duckdb_statement(data_dir, "customer_month_totals").to_pylist()
    all_time = run_duckdb_statement(data_dir, "customer_summary_all_time").to_pylist()
    arg_names = ["customer_ids", "customer_names", "months"]
    for key, filters in parse_tool_requests(data_dir, replay.CUSTOMER_TOOL, arg_names):
        ids, names, months = filter_sets = tuple(
            map(frozenset, filters or [[], [], []])
        )
        rows = (
            [row for row in monthly if row["order_month"] in months]
            if months
            else all_time
        )
        if ids or names:
            rows = [
                r
                for r in rows
                if r["customer_id"] in ids or r["customer_name"] in names
            ]
        yield key, filters and filter_sets, rows


# The customers and calls below are synthetic test data.
def make_mart(spark, folder, customers, order_customer_ids):
    """Build a mart with a profile per (id, name) pair and a January order of 10.0 per listed ID."""
    write_table(
        folder,
        RAW_PROFILES,
        [(*pair, "", "jp", JANUARY, JANUARY) for pair in customers],
    )
    write_table(
        folder,
        RAW_ORDERS,
        [("o", key, 10.0, "", "20250105", JANUARY) for key in order_customer_ids],
    )
    return Mart.from_raw(spark, str(folder))


def replay_with_arguments(spark, mart, *call_args):
    """Replay customer tool calls with the given arguments. Each call is logged twice."""
    calls = [
        (n, 1, replay.CUSTOMER_TOOL, json.dumps(args))
        for n, args in enumerate(call_args)
    ]
    ddl = "message_id bigint, call_no int, tool_name string, args_json string"
    return replay.answer_customer_requests(make_df(spark, ddl, calls * 2), mart).drop(
        "call_no"
    )


def test_unrequested_customers_are_not_shuffled_by_key(no_broadcast, tmp_path):
    names_by_id = {f"K{n}": f"Name {n}" for n in range(1000)}
    mart = make_mart(no_broadcast, tmp_path, names_by_id.items(), names_by_id)
    call_args = {}, {"customer_ids": ["K7"]}, {"customer_names": ["Name 8"]}
    result = replay_with_arguments(no_broadcast, mart, *call_args)
    assert 0 < count_shuffled_rows(result, "key") < 50
    assert_rows_equal(
        result.select("n_rows", "top_customer_id"), [(1000, "K0"), (1, "K7"), (1, "K8")]
    )


def test_replay_handles_null_empty_and_duplicate_customers(no_broadcast, tmp_path):
    customers = [
        ("A", "Ann"),
        ("A", "Ann"),
        ("B", "Ann"),
        ("C", None),
        ("", ""),
        (None, "Nobody"),
    ]
    mart = make_mart(
        no_broadcast, tmp_path, customers, ["A", "B", "B", "C", "", None, "no profile"]
    )
    cases = [
        ({}, True, 6, 7, 70.0, "B"),
        (
            {"customer_ids": ["A", "A"], "customer_names": ["Ann"]},
            True,
            2,
            3,
            30.0,
            "B",
        ),
        (
            {"customer_ids": ["C", "no profile"], "months": ["2025-01", ""]},
            True,
            2,
            2,
            20.0,
            "C",
        ),
        ({"customer_names": [""]}, True, 1, 1, 10.0, ""),
        (
            {"customer_ids": ["Ann"], "customer_names": ["Nobody", "A"]},
            True,
            0,
            0,
            0.0,
            None,
        ),
        ({"customer_ids": ["B", None]}, False, None, None, None, None),
    ]
    result = replay_with_arguments(no_broadcast, mart, *(case[0] for case in cases))
    assert_rows_equal(result, [(n, *case[1:]) for n, case in enumerate(cases)])
    assert_rows_equal(replay_with_arguments(no_broadcast, mart), [])


def test_stored_customer_is_matched_by_previous_name(spark, lake):
    history = [
        ("A", "Ann", "Japan", JANUARY, 1, 10.0, 10.0),
        ("A", "Anna", "Japan", FEBRUARY, 2, 5.0, 2.5),
    ]
    lake.register(FCT_ORDERS)
    lake.replace(CUSTOMER_SUMMARY, make_df(spark, CUSTOMER_SUMMARY.ddl, history))
    by_id = {"customer_ids": ["A"]}
    by_name = {"customer_names": ["Ann"]}
    result = replay_with_arguments(
        spark, Mart.stored(lake), by_name, by_id, by_id | by_name
    )
    combined_totals = (True, 2, 3, 15.0, "A")
    assert_rows_equal(
        result,
        [(0, True, 1, 1, 10.0, "A"), (1, *combined_totals), (2, *combined_totals)],
    )


def test_common_name_lookup_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    template_df = make_df(
        session, CUSTOMER_SUMMARY.ddl, [("", "Guest", "Japan", JANUARY, 1, 1.0, 1.0)]
    )
    summary_df = session.range(20_000).selectExpr("string(id) AS customer_id")
    summary_df = summary_df.crossJoin(template_df.drop("customer_id"))
    result = replay_with_arguments(
        session, Mart(lambda table: summary_df), {"customer_names": ["Guest"]}
    )
    assert result.collect() == [(0, True, 20_000, 20_000, 20_000.0, "0")]
    assert re.search(r"Join\(skew=true\) \[customer_name", get_executed_plan(result))
