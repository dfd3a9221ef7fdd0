"""Streaming updates to the daily order quality, rolling average and order state tables.

Each `update_` function processes new records and returns the stored table. Call it again with the
same lakehouse to resume. Results are independent of arrival order and batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.dates import parse_date_multi
from ordermart.plans import definitions
from ordermart.plans.definitions import VALID_AMOUNT
from ordermart.schemas import DIM_CUSTOMERS, FCT_ORDERS, RAW_ORDERS, RAW_PROFILES, Table
from ordermart.sources.inputs import read_input, stream_input
from ordermart.sources.lakehouse import Lakehouse
from ordermart.streaming.loads import (
    LOAD_CUTOFFS,
    append_incremental_loads,
    stream_in_batches,
)
from ordermart.streaming.runner import (
    process_available_batches,
    merge_stream,
    upsert_stream,
)

LATE_AFTER_DAYS = 7
WINDOW_DAYS = 7

ORDER_QUALITY = Table(
    "audit",
    "daily_order_quality",
    "load_date date, rows_read bigint, rows_dropped bigint, drop_rate double, "
    "rows_undated bigint, rows_without_id bigint, rows_late bigint",
    "Per day of loading, the raw orders that were dropped, undated, without an id or late",
)
ROLLING_AOV = Table(
    "golden",
    "rolling_regional_aov",
    "country string, window_start date, total_order_count bigint, total_order_amount double, "
    f"aov double, subtotal {money.SUBTOTAL_SCHEMA}",
    "Orders, revenue and average order value per country over the week starting on each day",
)
ORDER_CHANGES = Table(
    "silver",
    "order_state_changes",
    f"{FCT_ORDERS.ddl}, loaded_at timestamp, n_records bigint",
    "Each batch's latest record of the orders that it holds, with their number of records",
)

_RECORD_PRECEDENCE = ("loaded_at", "amount", "status", "customer_id", "order_date")


def update_order_quality(lake: Lakehouse, raw_orders: DataFrame) -> DataFrame:
    """Update quality metrics per load date. State is one row per day, so it needs no eviction."""
    is_valid = VALID_AMOUNT.condition
    is_late = f"datediff(load_date, order_date) > {LATE_AFTER_DAYS}"
    daily_metrics = (
        raw_orders.withColumn("order_date", parse_date_multi("order_dt"))
        .withColumn("load_date", F.to_date("loaded_at"))
        .groupBy("load_date")
        .agg(
            F.expr("count(*) AS rows_read"),
            F.expr(f"count_if({VALID_AMOUNT.violation}) AS rows_dropped"),
            F.expr(f"count_if({is_valid} AND order_date IS NULL) AS rows_undated"),
            F.expr(f"count_if({is_valid} AND order_id IS NULL) AS rows_without_id"),
            F.expr(f"count_if({is_valid} AND {is_late}) AS rows_late"),
        )
        .withColumn("drop_rate", F.expr("rows_dropped / rows_read"))
    )

    def overwrite_metrics(metrics_df: DataFrame, batch_id: int) -> None:
        lake.replace(ORDER_QUALITY, metrics_df)

    process_available_batches(
        lake, ORDER_QUALITY, daily_metrics, overwrite_metrics, output_mode="complete"
    )
    return lake.read(ORDER_QUALITY)


def update_rolling_aov(
    lake: Lakehouse, raw_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Merge each new order into the seven sliding windows that contain its order date."""

    def compute_window_subtotals(batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate by day so only daily totals, not all orders, are exploded into seven windows.
        window_starts = f"sequence(date_sub(order_date, {WINDOW_DAYS - 1}), order_date)"
        enriched_orders = definitions.enrich_orders(
            definitions.clean_orders(batch_df), customers
        )
        daily_totals = definitions.aggregate_order_subtotals(
            enriched_orders, "country", "order_date"
        )
        return daily_totals.withColumn(
            "window_start", F.expr(f"explode({window_starts})")
        )

    def merge_subtotals(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(incoming_df, allowMissingColumns=True)
        window_totals = definitions.sum_subtotals(
            combined_df.groupBy("country", "window_start")
        )
        return definitions.with_rounded_metrics(window_totals)

    return merge_stream(
        lake, ROLLING_AOV, raw_orders, compute_window_subtotals, merge_subtotals
    ).drop("subtotal")


def update_order_state(lake: Lakehouse, raw_orders: DataFrame) -> DataFrame:
    """Upsert the latest valid record and the valid record count for each order ID."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("order_id")
            .agg(
                F.expr(f"max(struct({', '.join(_RECORD_PRECEDENCE)})) AS record"),
                F.expr("sum(n_records) AS n_records"),
            )
            .selectExpr("order_id", "record.*", "n_records")
        )

    valid_orders = definitions.clean_orders(raw_orders, keep=["loaded_at"]).filter(
        "order_id IS NOT NULL"
    )
    changes = valid_orders.selectExpr("*", "1L AS n_records")
    return upsert_stream(
        lake, ORDER_CHANGES, changes, get_latest_records, keys=["order_id"]
    )


def stream_order_quality(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Compute daily quality metrics for all raw orders. Pass the same `lake` to resume a run."""
    raw_orders = stream_input(spark, data_dir, RAW_ORDERS)
    return update_order_quality(lake or Lakehouse.scratch(spark), raw_orders)


def stream_rolling_regional_aov(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Stream all raw orders and return the rolling seven-day average order value per region."""
    lake = Lakehouse.scratch(spark)
    profiles = read_input(spark, data_dir, RAW_PROFILES)
    customers = lake.replace(DIM_CUSTOMERS, definitions.get_latest_profiles(profiles))
    raw_orders = stream_in_batches(spark, data_dir, RAW_ORDERS, n_batches)
    return update_rolling_aov(lake, raw_orders, customers)


def stream_latest_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per order, resuming from the checkpoint for each load."""
    lake = Lakehouse.scratch(spark)
    for _ in append_incremental_loads(lake, data_dir, RAW_ORDERS, LOAD_CUTOFFS):
        order_state = update_order_state(lake, lake.read_stream(RAW_ORDERS))
    return order_state
