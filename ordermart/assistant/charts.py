"""Extract chart and report data from each message's result table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.assistant.results import call_block_sql, build_message_tables
from ordermart.functions import cells
from ordermart.functions.dates import MONTH_LABEL
from ordermart.operators.ordered import with_exclusive_running_total
from ordermart.operators.selection import top_n_per_group
from ordermart.schemas import TOOL_CALLS
from ordermart.sources.inputs import read_input

# Candidate columns for chart values, series and labels, in priority order.
LINE_VALUE_COLUMNS = ("aov", "avg_order_value", "total_order_amount")
LINE_SERIES_COLUMNS = ("country", "customer_name")
BAR_VALUE_COLUMNS = (*LINE_VALUE_COLUMNS, "total_order_count")
BAR_LABEL_COLUMNS = (*LINE_SERIES_COLUMNS, "customer_id")

# Size limits for bar charts and report tables.
MAX_BARS = 15
MAX_REPORT_ROWS = 30
MAX_CELL_CHARS = 15

_TIME_OF_DAY = (
    r"[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:[.,]\d+)?)?(?:Z|[-+]\d\d(?::?\d\d)?)?"
)
_MONTH_OR_DAY = rf"\A{MONTH_LABEL}(?:-\d\d(?:{_TIME_OF_DAY})?)?\z"
_HAS_MONTH_COLUMN = "array_contains(columns, 'order_month')"
_EXPLODE_RECORDS = "posexplode(records) AS (place, record)"


def _first_available_column(
    candidates: Sequence[str], fallback_sql: str = "NULL"
) -> Column:
    when_clauses = " ".join(
        f"WHEN array_contains(columns, '{c}') THEN '{c}'" for c in candidates
    )
    return F.expr(f"CASE {when_clauses} ELSE {fallback_sql} END")


def build_line_points(tool_calls: DataFrame) -> DataFrame:
    """Build line chart points from tables with `order_month`, numbered by month per series."""
    month_sql = cells.as_string("record['order_month']")
    call_block = call_block_sql(tool_calls)
    points = (
        build_message_tables(tool_calls, call_block)
        .withColumn(
            "value_name", _first_available_column(LINE_VALUE_COLUMNS, "first_numeric")
        )
        .withColumn("series_name", _first_available_column(LINE_SERIES_COLUMNS))
        .filter(f"{_HAS_MONTH_COLUMN} AND value_name IS NOT NULL")
        .selectExpr("*", _EXPLODE_RECORDS)
        .selectExpr(
            "message_id",
            "call_no",
            "place",
            "value_name",
            "series_name",
            f"{cells.as_text('record[series_name]')} AS series",
            f"IF({month_sql} RLIKE r'{_MONTH_OR_DAY}', try_cast({month_sql} AS DATE), NULL) AS point_month",
            f"{cells.as_double('record[value_name]')} AS point_value",
        )
        .filter("series_name IS NULL OR series IS NOT NULL")
    )
    month_sort_keys = "point_month IS NULL, point_month"
    order_by = f"{month_sort_keys}, call_no, place"
    block_key = call_block and f"struct({month_sort_keys}, {call_block})"
    return with_exclusive_running_total(
        points, "earlier", "1", ["message_id", "series"], order_by, block_key
    ).selectExpr(
        "message_id",
        "series",
        "int(earlier + 1) AS point_no",
        "point_month",
        "value_name",
        "point_value",
    )


def build_bars(tool_calls: DataFrame, n: int = MAX_BARS) -> DataFrame:
    """Return the first `n` records with a label and value from each table without `order_month`."""
    valid_records = (
        build_message_tables(tool_calls, call_block_sql(tool_calls))
        .filter(f"NOT {_HAS_MONTH_COLUMN}")
        .withColumn(
            "label_name", _first_available_column(BAR_LABEL_COLUMNS, "get(columns, 0)")
        )
        .withColumn(
            "value_name", _first_available_column(BAR_VALUE_COLUMNS, "first_numeric")
        )
        .selectExpr("*", _EXPLODE_RECORDS)
        .withColumn("bar_label", F.expr(cells.as_text("record[label_name]")))
        .withColumn("bar_value", F.expr(cells.as_double("record[value_name]")))
        .dropna(subset=["bar_label", "bar_value"])
    )
    bars = top_n_per_group(
        valid_records, ["message_id"], ["call_no", "place"], n, "bar_no"
    )
    return bars.selectExpr(
        "message_id", "bar_no", "label_name", "bar_label", "value_name", "bar_value"
    )


def build_report_cells(tool_calls: DataFrame, n: int = MAX_REPORT_ROWS) -> DataFrame:
    """Explode the first `n` rows of each table into cells, truncating text to `MAX_CELL_CHARS`."""
    records = build_message_tables(tool_calls, call_block_sql(tool_calls)).selectExpr(
        "message_id",
        "call_no",
        "columns",
        f"posexplode(slice(records, 1, {n})) AS (place, record)",
    )
    return (
        top_n_per_group(records, ["message_id"], ["call_no", "place"], n, "row_no")
        .selectExpr("*", "posexplode(columns) AS (column_index, column_name)")
        .selectExpr(
            "message_id",
            "row_no",
            "column_index + 1 AS col_no",
            "column_name",
            f"left(column_name, {MAX_CELL_CHARS}) AS heading",
            f"left({cells.as_text('record[column_name]')}, {MAX_CELL_CHARS}) AS cell",
        )
    )


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_line_points` on all logged tool calls."""
    return build_line_points(read_input(spark, data_dir, TOOL_CALLS))


def category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_bars` on all logged tool calls."""
    return build_bars(read_input(spark, data_dir, TOOL_CALLS))


def report_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_report_cells` on all logged tool calls."""
    return build_report_cells(read_input(spark, data_dir, TOOL_CALLS))
