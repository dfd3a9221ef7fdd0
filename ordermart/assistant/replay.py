"""Replay all logged calls to the two typed query tools against the current tables.

Calls are replayed in one batch using equi-joins, so the tables are read once regardless of the
number of calls.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.strict_json import get_entry, parse_object_entries
from ordermart.functions.text import sql_literal
from ordermart.operators.joins import left_join_lookup
from ordermart.operators.shared_ranks import join_and_rank_selections
from ordermart.operators.sizing import tasks_for_scan
from ordermart.plans.definitions import weighted_rollup
from ordermart.plans.mart import Mart
from ordermart.schemas import (
    CUSTOMER_SUMMARY,
    FCT_ORDERS,
    REGIONAL_AOV,
    TOOL_CALLS,
    Table,
)
from ordermart.serving.summaries import ALL_MONTHS, CUSTOMER_COLUMNS, regional_totals
from ordermart.sources.inputs import read_input
from ordermart.sources.lakehouse import Lakehouse
from ordermart.sources.storage import snapshot, temporary_snapshot

# The names under which the assistant logs its typed query tools.
CUSTOMER_TOOL = "get_customer_transaction_summary"
REGIONAL_TOOL = "get_regional_monthly_aov"

CUSTOMER_CALLS = Table(
    "assistant",
    "customer_calls",
    "message_id bigint, call_no int, request_id string",
    "The distinct request that each valid call of the customer query makes",
    sort_by=("message_id",),
)
CUSTOMER_ANSWERS = Table(
    "assistant",
    "customer_answers",
    "request_id string, message_id bigint, call_no int, n_requests bigint, "
    f"{CUSTOMER_SUMMARY.ddl.replace('timestamp', 'string')}, spend_rank bigint",
    "The rows that answer each distinct customer request, with the first call that made it",
    sort_by=("request_id",),
    # Answers compress well: long customer sequences repeat, and ranks increase by small deltas.
    write_options=(
        ("compression", "zstd"),
        ("parquet.writer.version", "v2"),
        ("parquet.page.row.count.limit", "200000"),
    ),
)

_CUSTOMER_LIST_ARGS = ("customer_ids", "customer_names", "months")
_JOIN_KEY = "to_json(array(subject, month)) AS key"
_NOT_MATCHED_BY_NAME = "array_contains(customer_names, also_named) IS NOT TRUE"
_NULL_OR_STRING_ARRAY = r'\A(null|\[("([^"\\]++|\\.)*+",?)*+\])\z'


def parse_logged_requests(
    tool_calls: DataFrame, tool_name: str, list_args: Sequence[str]
) -> DataFrame:
    """Deduplicate a tool's calls and parse their list arguments into arrays of distinct values.

    `is_valid` is true if the arguments are a JSON object in which each of `list_args` is missing,
    null or an array of strings. A missing or null list becomes an empty array.
    """
    checks = [
        f"nvl({name}, 'null') RLIKE {sql_literal(_NULL_OR_STRING_ARRAY)}"
        for name in list_args
    ]
    return (
        tool_calls.filter(F.col("tool_name") == tool_name)
        .selectExpr("message_id", "call_no", "args_json")
        .distinct()
        .withColumn(
            "args", F.explode(F.array(parse_object_entries("args_json", "variant")))
        )
        .withColumns(
            {name: F.to_json(get_entry("args", name)["value"]) for name in list_args}
        )
        .selectExpr(
            "message_id",
            "call_no",
            f"args IS NOT NULL AND {' AND '.join(checks)} AS is_valid",
            *(
                f"array_distinct(nvl(from_json({name}, 'array<string>'), array())) AS {name}"
                for name in list_args
            ),
        )
    )


def answer_regional_requests(tool_calls: DataFrame, mart: Mart) -> DataFrame:
    """Return the result rows for each valid regional request."""
    requests = parse_logged_requests(tool_calls, REGIONAL_TOOL, ["countries", "months"])
    # The join key is a one-element array per country, or an empty array for no country filter.
    join_keys = "IF(size(countries) = 0, array(array()), transform(countries, name -> array(name)))"
    keyed_requests = requests.filter("is_valid").withColumn(
        "key", F.expr(f"explode({join_keys})")
    )
    totals = regional_totals(mart)
    keyed_totals = totals.withColumn(
        "key", F.expr("explode(array(array(), array(country)))")
    )
    return (
        keyed_requests.join(keyed_totals, "key")
        .filter("size(months) = 0 OR array_contains(months, order_month)")
        .selectExpr("message_id", "call_no", *totals.columns)
    )


def _parse_customer_calls(tool_calls: DataFrame) -> DataFrame:
    """Parse customer calls and hash each valid call's sorted list arguments into a `request_id`."""
    sorted_args = ", ".join(f"sort_array({name})" for name in _CUSTOMER_LIST_ARGS)
    request_id = F.expr(f"IF(is_valid, sha2(to_json(array({sorted_args})), 256), NULL)")
    calls = parse_logged_requests(tool_calls, CUSTOMER_TOOL, _CUSTOMER_LIST_ARGS)
    return snapshot(calls.withColumn("request_id", request_id))


def _explode_request_keys(calls: DataFrame) -> DataFrame:
    """Explode each distinct request into join keys of subject (ID, name or everyone) and month."""
    subjects = """
        IF(size(customer_ids) + size(customer_names) = 0,
           array('everyone'),
           transform(customer_ids, v -> 'id ' || v)
           || transform(customer_names, v -> 'name ' || v))"""
    return (
        calls.filter("is_valid")
        .dropDuplicates(["request_id"])
        .withColumn("subject", F.expr(f"explode({subjects})"))
        .withColumn("month", F.explode_outer("months"))
        .selectExpr("request_id", "customer_names", _JOIN_KEY)
    )


def _get_requested_customers(calls: DataFrame, mart: Mart) -> DataFrame:
    """Return each requested customer, flagged if any request lists them `by_id` or `by_name`."""
    # Deduplicating names on their own would stop Spark from splitting a skewed join on a common name.
    filter_values = (
        calls.filter("is_valid")
        .selectExpr(
            "stack(2, true, customer_ids, false, customer_names) AS (is_id, texts)"
        )
        .selectExpr("explode(texts) AS text", "is_id")
        .distinct()
    )
    ids = filter_values.filter("is_id").withColumnRenamed("text", "customer_id")
    names = filter_values.filter("NOT is_id").withColumnRenamed("text", "customer_name")
    name_matches = mart.customer_names().join(names, "customer_name", "semi")
    return (
        ids.union(name_matches.selectExpr("customer_id", "false"))
        .groupBy("customer_id")
        .agg(F.expr("any(is_id) AS by_id"), F.expr("any(NOT is_id) AS by_name"))
    )


def _build_keyed_summaries(calls: DataFrame, mart: Mart) -> DataFrame:
    """Build monthly and all-time customer summaries, repeated for each matching join `key`.

    Customers not listed in any call get only the `everyone` key. ID-keyed rows carry the name in
    `also_named`, so a customer requested by both ID and name can be counted once, under the name.
    """
    periods = "explode(array_distinct(array(NULL, date_format(order_month, 'yyyy-MM')))) AS month"
    summaries = mart[CUSTOMER_SUMMARY].join(
        _get_requested_customers(calls, mart), "customer_id", "left"
    )
    # Each row fans out to up to six, which Spark cannot know when it sizes tasks by shuffle bytes.
    summaries = summaries.repartition(tasks_for_scan(mart[FCT_ORDERS]), "customer_id")
    summaries = summaries.selectExpr("*", periods)
    subjects = """stack(3,
        IF(by_id, 'id ' || customer_id, NULL), customer_name,
        IF(by_name, 'name ' || customer_name, NULL), NULL,
        'everyone', NULL) AS (subject, also_named)"""
    totals = weighted_rollup(
        summaries, [*CUSTOMER_COLUMNS, "by_id", "by_name", "month"], "avg_order_value"
    )
    return (
        totals.selectExpr("*", subjects)
        .filter("subject IS NOT NULL")
        .selectExpr("*", _JOIN_KEY)
    )


def answer_customer_requests(tool_calls: DataFrame, mart: Mart) -> DataFrame:
    """Return one row per customer request with its result's row count, totals and top customer.

    Each distinct request is evaluated once from totals pre-aggregated by join key, so a request
    for all customers or for a common name is never joined to individual customer rows.
    """
    calls = _parse_customer_calls(tool_calls)
    top_customer = (
        "min(IF(customer_id IS NULL, NULL, struct(-total_order_amount, customer_id)))"
    )
    subtotals = (
        _build_keyed_summaries(calls, mart)
        .groupBy("key", "also_named")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("sum(total_order_count) AS orders"),
            money.subtotal("total_order_amount").alias("amount"),
            F.expr(f"{top_customer} AS leader"),
        )
    )
    answers = (
        left_join_lookup(
            _explode_request_keys(calls), subtotals, "key", spread_by="request_id"
        )
        .filter(f"n_rows IS NOT NULL AND {_NOT_MATCHED_BY_NAME}")
        .groupBy("request_id")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(orders) AS total_order_count"),
            money.merge_subtotals("amount").alias("amount"),
            F.expr("min(leader).customer_id AS top_customer_id"),
        )
        .withColumn("total_order_amount", money.subtotal_value("amount"))
    )
    metrics = ("n_rows", "total_order_count", "total_order_amount")
    return left_join_lookup(
        calls, answers, "request_id", spread_by="message_id"
    ).selectExpr(
        "message_id",
        "call_no",
        "is_valid",
        *(f"IF(is_valid, nvl({metric}, 0), NULL) AS {metric}" for metric in metrics),
        "top_customer_id",
    )


def store_customer_answers(
    lake: Lakehouse, tool_calls: DataFrame, mart: Mart
) -> DataFrame:
    """Write the ranked result rows of each distinct customer request, tagged with its first call."""
    calls = _parse_customer_calls(tool_calls)
    requests = (
        lake.replace(CUSTOMER_CALLS, calls.filter("is_valid"))
        .groupBy("request_id")
        .agg(
            F.expr("min(struct(message_id, call_no)) AS first"),
            F.expr("count(*) AS n_requests"),
        )
        .select("request_id", "first.*", "n_requests")
    )
    keyed_requests = _explode_request_keys(calls).join(requests, "request_id")
    summaries = _build_keyed_summaries(calls, mart).withColumn(
        "order_month", F.expr(f"nvl(month, '{ALL_MONTHS}')")
    )
    summaries = summaries.select("key", "also_named", *CUSTOMER_SUMMARY.columns)
    with join_and_rank_selections(
        keyed_requests,
        summaries,
        "request_id",
        "total_order_amount",
        "also_named",
        _NOT_MATCHED_BY_NAME,
    ) as ranked:
        return lake.replace(
            CUSTOMER_ANSWERS, ranked.withColumnRenamed("rank", "spend_rank")
        )


def fetch_customer_answer(lake: Lakehouse, message_id: int, call_no: int) -> DataFrame:
    """Return a call's stored answer by descending spend, or no rows for an invalid or unknown call."""
    call_filter = (F.col("message_id") == message_id) & (F.col("call_no") == call_no)
    request_ids = [
        call.request_id
        for call in lake.read(CUSTOMER_CALLS).filter(call_filter).take(1)
    ]
    answer = lake.read(CUSTOMER_ANSWERS).filter(F.col("request_id").isin(request_ids))
    return answer.select(*CUSTOMER_SUMMARY.columns, "spend_rank").orderBy(
        "spend_rank", *CUSTOMER_COLUMNS
    )


def replay_customer_answers(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Replay all logged customer requests and store the full answer once per distinct request."""
    lake = lake or Lakehouse.scratch(spark)
    calls = read_input(spark, data_dir, TOOL_CALLS)
    return store_customer_answers(lake, calls, Mart.from_raw(spark, data_dir)).drop(
        "request_id"
    )


def replay_customer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged customer requests against current data and summarise each answer."""
    calls = read_input(spark, data_dir, TOOL_CALLS)
    return answer_customer_requests(calls, Mart.from_raw(spark, data_dir))


def replay_regional_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged regional requests against current data."""
    calls = read_input(spark, data_dir, TOOL_CALLS)
    # With accurate size statistics, Spark broadcasts the small regional table and avoids
    # shuffling the requests.
    return answer_regional_requests(
        calls, Mart.from_raw(spark, data_dir, shared=[REGIONAL_AOV])
    )
