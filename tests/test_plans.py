"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re
import threading
from datetime import date

import pytest

from ordermart.analytics import trends
from ordermart.assistant import charts, replay, results
from ordermart.functions.dates import parse_date_multi
from ordermart.plans.mart import Mart
from ordermart.schemas import (
    DIM_CUSTOMERS,
    FCT_ORDERS_EXTENDED,
    MONTHLY_STATS,
    RAW_ORDERS,
)
from ordermart.serving import free_text, handover, questions
from ordermart.sources.storage import snapshot
from tests.support import assert_rows_equal, make_df, get_executed_plan


def find_parquet_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet .*", plan)


def count_raw_order_scans(result) -> int:
    return sum(
        RAW_ORDERS.name in scan
        for scan in find_parquet_scans(get_executed_plan(result))
    )


def test_customer_filter_is_pushed_down_to_both_raw_tables(spark, sample_dir):
    scans = find_parquet_scans(
        get_executed_plan(questions.customer_lifetime(spark, sample_dir))
    )
    assert ["EqualTo(customer_id,C001)" in scan for scan in scans] == [True, True]
    assert not any("status" in scan or "loaded_at" in scan for scan in scans)


def test_profiles_are_partially_aggregated_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(Mart.from_raw(spark, sample_dir)[DIM_CUSTOMERS])
    assert plan.index("Exchange") < plan.index("partial_max") and "Window" not in plan


def test_orders_are_aggregated_before_customer_join(spark, sample_dir):
    plan = get_executed_plan(Mart.from_raw(spark, sample_dir)[MONTHLY_STATS])
    assert plan.index("Join") < plan.index("partial_count")


def test_top_customers_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(trends.top_customers_per_region_month(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_global_rank_shuffles_only_block_totals_to_single_partition(spark, sample_dir):
    plan = get_executed_plan(questions.month_leaderboard(spark, sample_dir))
    (exchange_input,) = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert "HashAggregate(keys=[_block" in exchange_input


@pytest.mark.parametrize("job", [charts.trend_series, results.flatten_results])
def test_short_runs_are_decoded_once_and_shuffled_once(spark, sample_dir, job):
    plan = get_executed_plan(job(spark, sample_dir))
    assert [
        plan.count(operator) for operator in ("from_json", "EvalPython", "Exchange")
    ] == [1, 1, 1]


def test_non_broadcast_dimension_join_scans_orders_once(no_broadcast, sample_dir):
    extended_orders = Mart.from_raw(no_broadcast, sample_dir)[FCT_ORDERS_EXTENDED]
    for result in (extended_orders, trends.revenue_cube(no_broadcast, sample_dir)):
        assert (
            count_raw_order_scans(result) == 1
            and len(find_parquet_scans(get_executed_plan(result))) == 2
        )


@pytest.mark.parametrize("job", [handover.union_results])
def test_shared_table_is_computed_once(no_broadcast, sample_dir, monkeypatch, job):
    snapshot_inputs = []
    test_thread = threading.current_thread()

    def snapshot_spy(df):
        if threading.current_thread() is test_thread:
            snapshot_inputs.append(df)
        return snapshot(df)

    monkeypatch.setattr("ordermart.plans.mart.snapshot", snapshot_spy)
    assert count_raw_order_scans(job(no_broadcast, sample_dir)) == 0
    assert sum(map(count_raw_order_scans, snapshot_inputs)) == 1


def test_question_totals_are_aggregated_without_shuffling_by_label(
    no_broadcast, odd_dir
):
    mart = Mart.from_raw(no_broadcast, odd_dir)
    messages = make_df(
        no_broadcast, "message_id bigint, question string", [(1, "Top 3 customers")]
    )
    planned = snapshot(free_text.plan_questions(messages, mart[DIM_CUSTOMERS]))
    shuffles = re.findall(
        r"Exchange .*", get_executed_plan(free_text.compute_answer_rows(planned, mart))
    )
    assert shuffles and not any("label" in shuffle for shuffle in shuffles)


def test_cube_explodes_aggregated_cells_instead_of_customer_rows(spark, sample_dir):
    plan = get_executed_plan(trends.revenue_cube(spark, sample_dir))
    assert "customer_id" not in plan[: plan.index("Generate")]


def test_customer_replay_repartitions_before_unpivoting_join_keys(spark, sample_dir):
    plan = get_executed_plan(replay.replay_customer_requests(spark, sample_dir))
    assert plan.index("Generate stack") < plan.index("REPARTITION_BY_NUM")


def test_dates_are_parsed_strictly_without_regex(spark):
    valid_dates = ["2024-11-12", "2024/11/12", "20241112"]
    # The malformed dates are synthetic test data.
    noise_chars = " \t\n\0T+-/.x１"
    mutated_once = {
        t[:i] + char + t[i + 1 :]
        for t in valid_dates
        for i in range(len(t) + 1)
        for char in noise_chars
    }
    mutated_twice = {
        t[:i] + char + t[i + 1 :]
        for t in mutated_once
        for i in range(len(t))
        for char in noise_chars
    }
    texts = {*valid_dates, *mutated_twice, "0000-11-12", "00001112"}
    df = snapshot(make_df(spark, "text string", [(text,) for text in texts]))
    parsed = df.select("text", parse_date_multi("text"))
    assert "RLIKE" not in get_executed_plan(parsed)
    assert_rows_equal(
        parsed,
        [(text, date(2024, 11, 12) if text in valid_dates else None) for text in texts],
    )
