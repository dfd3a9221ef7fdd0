"""Convert the assistant's tool results into typed rows, CSV downloads and usage statistics.

A message's *table* holds all records from its run, ordered by call and then by position within the
call. Each field becomes a column, in order of first appearance. Duplicates from retries are kept.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import cells
from ordermart.functions.text import csv_field
from ordermart.functions.tool_results import (
    RECORDS_SCHEMA,
    is_standard_error,
    unwrap_result,
    parse_standard_records,
)
from ordermart.operators.decoding import decode_to_struct
from ordermart.operators.joins import left_join_lookup
from ordermart.operators.ordered import with_exclusive_running_total
from ordermart.operators.sizing import repartition_scan
from ordermart.schemas import TOOL_CALLS, Table
from ordermart.sources.exports import BYTE_ORDER_MARK
from ordermart.sources.inputs import read_input
from ordermart.sources.lakehouse import Lakehouse
from ordermart.sources.payloads import decode_result
from ordermart.sources.storage import snapshot

CALLS_PER_TASK = 256
EMPTY_DOWNLOAD = "no data"

KNOWN_FIELD_PARSERS = {
    "customer_id": cells.as_string,
    "customer_name": cells.as_string,
    "country": cells.as_string,
    "order_month": cells.as_string,
    "total_order_count": cells.as_bigint,
    "total_order_amount": cells.as_double,
    "avg_order_value": cells.as_double,
    "aov": cells.as_double,
}

DOWNLOAD_PARTS = Table(
    "assistant",
    "download_parts",
    "message_id bigint, call_no int, n_rows int, n_cols int, content binary",
    "Each message's CSV download as UTF-8, in one part per call; the first has the header",
    sort_by=("message_id",),
)


def decode_calls(
    tool_calls: DataFrame, *extra_columns: str, by_run: bool = False
) -> DataFrame:
    """Decode and deduplicate calls, returning their keys, `extra_columns`, `records` and `is_error`.

    Only non-standard results fall back to the Python decoder. `by_run` repartitions by
    `message_id`, which avoids a second shuffle for short runs.
    """
    key_columns = ["message_id", "call_no"]
    fallback_text = F.expr("IF(records IS NULL AND NOT is_error, result_text, NULL)")
    calls = (
        repartition_scan(tool_calls)
        .withColumn("json", unwrap_result("result_text"))
        .withColumns(
            {
                "records": parse_standard_records("json"),
                "is_error": is_standard_error("json"),
            }
        )
        .withColumn(
            "other",
            decode_to_struct(
                fallback_text, decode_result, f"records {RECORDS_SCHEMA}, error boolean"
            ),
        )
        .selectExpr(
            *key_columns,
            *extra_columns,
            "nvl(records, other.records) AS records",
            "is_error IS TRUE OR other.error AS is_error",
        )
    )
    return (calls.repartition("message_id") if by_run else calls).dropDuplicates(
        key_columns
    )


def call_block_sql(tool_calls: DataFrame) -> str | None:
    """Return SQL that assigns calls to blocks, or None if all call numbers fall in the first block."""
    if tool_calls.filter(f"call_no < 0 OR call_no >= {CALLS_PER_TASK}").isEmpty():
        return None
    return f"floor(call_no / {CALLS_PER_TASK})"


def flatten(tool_calls: DataFrame) -> DataFrame:
    """Return one row per record, numbered within its message, with known fields as typed columns."""
    block_sql = call_block_sql(tool_calls)
    calls = decode_calls(tool_calls, by_run=not block_sql).filter("size(records) > 0")
    if block_sql:
        calls = snapshot(calls)
    return (
        with_exclusive_running_total(
            calls, "earlier", "size(records)", ["message_id"], "call_no", block_sql
        )
        .selectExpr(
            "message_id", "call_no", "earlier", "posexplode(records) AS (place, record)"
        )
        .selectExpr(
            "message_id",
            "call_no",
            "int(earlier + place + 1) AS row_no",
            "array_join(map_keys(record), ',') AS field_names",
            *(
                f"""{parser(f"record['{name}']")} AS {name}"""
                for name, parser in KNOWN_FIELD_PARSERS.items()
            ),
        )
    )


def build_message_tables(tool_calls: DataFrame, block_sql: str | None) -> DataFrame:
    """Decode each call and add its message's table metadata. `block_sql` is from `call_block_sql`.

    Adds `columns`, `first_numeric` (the first column with at least one number and no other
    non-null values), `has_records` and the run's `first_call`.
    """
    field_names = "array_distinct(flatten(transform(records, r -> map_keys(r))))"
    # The minimum flag is true only if there is at least one number and all non-null values are numbers.
    all_numeric = f"array_min(transform(records, r -> {cells.is_number('r[name]')}))"
    fields = f"""transform({field_names}, (name, place) -> named_struct(
        'first_seen', shiftleft(bigint(call_no), 32) + place,
        'name', name,
        'numeric', {all_numeric}))"""
    calls = decode_calls(tool_calls, by_run=not block_sql).withColumn(
        "fields", F.expr(fields)
    )

    columns = "array_distinct(sort_array(fields).name)"
    is_numeric = "array_min(filter(fields, field -> field.name = name).numeric)"
    return (
        (_describe_long_runs if block_sql else _describe_short_runs)(calls)
        .withColumn("columns", F.expr(columns))
        .withColumn(
            "first_numeric", F.expr(f"get(filter(columns, name -> {is_numeric}), 0)")
        )
        .drop("fields")
    )


def _describe_short_runs(calls: DataFrame) -> DataFrame:
    run_window = "OVER (PARTITION BY message_id)"
    return calls.withColumns(
        {
            "fields": F.expr(f"flatten(collect_list(fields) {run_window})"),
            "first_call": F.expr(f"min(call_no) {run_window}"),
            "has_records": F.expr(f"max(size(records)) {run_window} > 0"),
        }
    )


def _describe_long_runs(calls: DataFrame) -> DataFrame:
    """Add run metadata by aggregating and joining back, so no run has to fit in one task."""
    calls = snapshot(calls)
    run_metadata = (
        calls.selectExpr(
            "message_id", "call_no", "size(records) AS size", "inline_outer(fields)"
        )
        .groupBy("message_id", "name")
        .agg(
            F.expr(
                "struct(min(first_seen) AS first_seen, name, min(numeric) AS numeric) AS field"
            ),
            F.expr("min(call_no) AS call_no"),
            F.expr("max(size) AS size"),
        )
        .groupBy("message_id")
        .agg(
            F.expr("collect_list(field) FILTER (WHERE name IS NOT NULL) AS fields"),
            F.expr("min(call_no) AS first_call"),
            F.expr("max(size) > 0 AS has_records"),
        )
    )
    return left_join_lookup(calls.drop("fields"), run_metadata, "message_id")


def build_download_parts(tool_calls: DataFrame) -> DataFrame:
    """Serialise each message's table to CSV, one part per call, so no task needs a whole download."""

    def csv_line_sql(values: str) -> str:
        return (
            rf"concat_ws(',', transform({values}, text -> {csv_field('text')})) || '\n'"
        )

    header = f"IF(has_records, '{BYTE_ORDER_MARK}' || {csv_line_sql('columns')}, '{EMPTY_DOWNLOAD}')"
    record_line = csv_line_sql(
        f"transform(columns, name -> {cells.as_text('r[name]')})"
    )
    body = f"array_join(transform(records, r -> {record_line}), '')"
    return build_message_tables(tool_calls, call_block_sql(tool_calls)).selectExpr(
        "message_id",
        "call_no",
        "size(records) AS n_rows",
        "size(columns) AS n_cols",
        f"binary(IF(call_no = first_call, {header}, '') || {body}) AS content",
    )


def fetch_download(lake: Lakehouse, message_id: int) -> Iterator[bytes]:
    """Stream a message's stored download as byte chunks, in call order."""
    parts = (
        lake.read(DOWNLOAD_PARTS)
        .filter(F.col("message_id") == message_id)
        .orderBy("call_no")
    )
    return (bytes(part.content) for part in parts.toLocalIterator())


def flatten_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten logged results into typed rows, skipping errors and malformed or truncated results."""
    return flatten(read_input(spark, data_dir, TOOL_CALLS))


def result_downloads(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Store each message's CSV download and return its row count, column count and full text."""
    lake = lake or Lakehouse.scratch(spark)
    parts = build_download_parts(read_input(spark, data_dir, TOOL_CALLS))
    sorted_parts = (
        "sort_array(collect_list(struct(call_no, string(content) AS text))).text"
    )
    return (
        lake.replace(DOWNLOAD_PARTS, parts)
        .groupBy("message_id")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("max(n_cols) AS n_cols"),
            F.expr(f"array_join({sorted_parts}, '') AS csv_text"),
        )
    )


def tool_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls, messages, records, errors and repeated calls per day and tool."""
    tool_calls = read_input(spark, data_dir, TOOL_CALLS)
    calls = decode_calls(tool_calls, "tool_name", "args_json", "called_at")
    request_keys = ["message_id", "tool_name", "args_json"]
    is_first_day = (
        f"first_call = min(first_call) OVER (PARTITION BY {', '.join(request_keys)})"
    )
    return (
        calls.groupBy(*request_keys, F.expr("to_date(called_at) AS call_date"))
        .agg(
            F.expr("count(*) AS n_calls"),
            F.expr("sum(size(records)) AS n_records"),
            F.expr("count_if(size(records) > 0) AS n_with_rows"),
            F.expr("count_if(is_error) AS n_errors"),
            F.expr("min(call_no) AS first_call"),
        )
        .withColumn("n_repeats", F.expr(f"n_calls - int({is_first_day})"))
        .groupBy("call_date", "tool_name")
        .agg(
            F.expr("sum(n_calls) AS n_calls"),
            F.expr("count(DISTINCT message_id) AS n_messages"),
            F.expr("sum(n_records) AS n_records"),
            F.expr("sum(n_with_rows) AS n_with_rows"),
            F.expr("sum(n_errors) AS n_errors"),
            F.expr("sum(n_repeats) AS n_repeats"),
        )
    )
