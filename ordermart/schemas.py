"""Schemas for all input tables and the six published tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table definition: layer, name, schema, description and storage layout.

    A `restatable` table is populated by a stream and reset to empty on a full refresh. Each value
    of `partition_by` gets its own directory, enabling partition pruning. Files are sorted by
    `sort_by` for data skipping on those columns. `write_options` are passed to the Parquet writer.
    """

    layer: str
    name: str
    ddl: str
    comment: str
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    restatable: bool = False
    write_options: tuple[tuple[str, str], ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @cached_property
    def columns(self) -> list[str]:
        return self.schema.names


PROFILE_FIELDS = "customer_id string, customer_name string, email string, country string, created_ts timestamp"
ORDER_FIELDS = (
    "order_id string, customer_id string, amount double, status string, order_dt string"
)
_TOTALS_FIELDS = "total_order_count bigint, total_order_amount double"
# A row group cannot be split across tasks, so larger groups limit downstream parallelism.
ROWS_PER_GROUP = 125_000


def _bulk_write_options(plain: str, unordered: str) -> tuple[tuple[str, str], ...]:
    """Build Parquet write options for a large table from space-separated column names.

    Disables dictionary encoding for `plain` columns, whose cardinality is too high to benefit.
    Disables statistics for `unordered` columns: every page spans the full range, so none is skipped.
    """
    return (
        ("parquet.block.row.count.limit", str(ROWS_PER_GROUP)),
        ("parquet.size.statistics.enabled", "false"),
        *((f"parquet.enable.dictionary#{name}", "false") for name in plain.split()),
        *(
            (f"parquet.column.statistics.enabled#{name}", "false")
            for name in unordered.split()
        ),
    )


_ORDER_WRITE_OPTIONS = _bulk_write_options(
    plain="order_id customer_id amount", unordered="customer_id status"
)

RAW_PROFILES = Table(
    "bronze",
    "raw_customer_profile",
    f"{PROFILE_FIELDS}, loaded_at timestamp",
    "Every version of every customer profile, as it was typed",
)
RAW_ORDERS = Table(
    "bronze",
    "raw_order_transactions",
    f"{ORDER_FIELDS}, loaded_at timestamp",
    "Every order record, as it was loaded",
    write_options=_ORDER_WRITE_OPTIONS,
)

DIM_CUSTOMERS = Table(
    "silver",
    "dim_customers",
    PROFILE_FIELDS,
    "Each customer's latest profile, with a checked email and a standard country name",
    write_options=_bulk_write_options(
        plain="customer_id customer_name email created_ts",
        unordered="customer_name email country",
    ),
)
FCT_ORDERS = Table(
    "silver",
    "fct_orders",
    "order_id string, customer_id string, amount double, status string, order_date date",
    "Order records with a valid amount, their day read as a date",
    restatable=True,
    write_options=_ORDER_WRITE_OPTIONS,
)
FCT_ORDERS_EXTENDED = Table(
    "silver",
    "fct_orders_extended",
    f"{FCT_ORDERS.ddl}, customer_name string, email string, country string",
    "Order facts with the name, email and country the customer had when they were processed",
    restatable=True,
    write_options=_bulk_write_options(
        plain="order_id amount", unordered="status customer_name email"
    ),
)
MONTHLY_STATS = Table(
    "golden",
    "agg_customer_monthly_stats",
    f"order_month timestamp, country string, customer_id string, customer_name string, {_TOTALS_FIELDS}",
    "Order count and unrounded revenue per customer and month",
    write_options=_bulk_write_options(
        plain="customer_id customer_name total_order_amount",
        unordered="customer_id customer_name country",
    ),
)
CUSTOMER_SUMMARY = Table(
    "diamond",
    "sem_customer_transaction_summary",
    "customer_id string, customer_name string, country string, order_month timestamp, "
    f"{_TOTALS_FIELDS}, avg_order_value double",
    "Order count, revenue and average order value per customer and month",
    partition_by="order_month",
    sort_by=("customer_id",),
    write_options=_bulk_write_options(
        plain="customer_id customer_name total_order_amount avg_order_value",
        unordered="customer_name country",
    ),
)
REGIONAL_AOV = Table(
    "diamond",
    "sem_regional_monthly_aov",
    f"country string, order_month timestamp, {_TOTALS_FIELDS}, aov double",
    "Order count, revenue and average order value per country and month",
)

PUBLISHED_TABLES = (
    DIM_CUSTOMERS,
    FCT_ORDERS,
    FCT_ORDERS_EXTENDED,
    MONTHLY_STATS,
    CUSTOMER_SUMMARY,
    REGIONAL_AOV,
)

LANDING_FILES = Table(
    "bronze",
    "landing_files",
    "file_id bigint, feed string, file_name string, landed_at timestamp, file_bytes binary",
    "Delivered CSV files that are not yet in the raw tables",
)
SEMANTIC_FIELDS = Table(
    "bronze",
    "semantic_fields",
    "model_table string, field_name string, field_role string, declared_type string, "
    "aggregation string, description string",
    "The dimensions and metrics that the semantic model declares",
)
CHAT_MESSAGES = Table(
    "bronze",
    "chat_messages",
    "message_id bigint, session_id string, sent_at timestamp, question string",
    "Questions put to the assistant; each starts one run",
)
UPLOADED_FILES = Table(
    "bronze",
    "uploaded_files",
    "upload_id bigint, message_id bigint, pos int, file_name string, file_bytes binary",
    "Files attached to questions",
)
UPLOADED_PDFS = Table(
    "bronze",
    "uploaded_pdfs",
    "upload_id bigint, file_name string, file_bytes binary",
    "Files handed in as PDFs, attached to no question",
)
TOOL_CALLS = Table(
    "bronze",
    "tool_calls",
    "message_id bigint, call_no int, iteration int, tool_name string, args_json string, "
    "result_text string, called_at timestamp",
    "Calls of the query tools with their results; a call may be logged more than once",
)
ANSWER_REVIEWS = Table(
    "bronze",
    "answer_reviews",
    "message_id bigint, iteration int, answer string, response string, reviewed_at timestamp",
    "Attempts at an answer with their review; an attempt may be logged more than once",
)
SQL_STATEMENTS = Table(
    "bronze",
    "sql_statements",
    "statement_id bigint, written_at timestamp, sql_text string",
    "SQL as a language model wrote it, before screening",
)
TRACE_SPANS = Table(
    "bronze",
    "trace_spans",
    "span_id bigint, parent_span_id bigint, message_id bigint, span_kind string, "
    "span_name string, model_name string, started_at timestamp, ended_at timestamp, "
    "token_usage struct<input_tokens: bigint, output_tokens: bigint>, error_text string",
    "Timed steps of the assistant's runs; a span may be logged more than once",
)
MODEL_RATES = Table(
    "bronze",
    "model_rates",
    "model_name string, input_rate double, output_rate double",
    "What each language model costs per million tokens",
)
