"""Refresh pipeline for the six published tables.

    raw profiles ---replace--> dim_customers ---------.
    raw orders -----stream---> fct_orders --stream--> fct_orders_extended
        --replace--> agg_customer_monthly_stats --replace--> the two semantic tables

Each order is processed once and retains the customer attributes as of processing time.
Aggregates are recomputed from all facts, so late-arriving orders count toward the correct month.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.operators.sizing import repartition_scan
from ordermart.plans import definitions
from ordermart.schemas import (
    CUSTOMER_SUMMARY,
    DIM_CUSTOMERS,
    FCT_ORDERS,
    FCT_ORDERS_EXTENDED,
    MONTHLY_STATS,
    PUBLISHED_TABLES,
    RAW_ORDERS,
    RAW_PROFILES,
    REGIONAL_AOV,
    Table,
)
from ordermart.session import run_concurrently
from ordermart.sources.inputs import validate_input_schema, read_input, stream_input
from ordermart.sources.lakehouse import Lakehouse
from ordermart.streaming.runner import process_available_batches

RULE_COUNTS = Table(
    "audit",
    "rule_counts",
    "rule_name string, rows_kept bigint, rows_dropped bigint",
    "How many raw orders each quality rule kept and dropped, per batch",
    restatable=True,
)

BatchHook = Callable[[Table, int], object]


def refresh(
    lake: Lakehouse,
    raw_orders: DataFrame,
    raw_profiles: DataFrame | None,
    on_batch: BatchHook | None = None,
) -> None:
    """Refresh all six tables. Safe to retry after a failure at any point.

    `raw_orders` is a stream, so only unprocessed rows are read. If `raw_profiles` is None, the
    stored dimension is left unchanged. `on_batch(table, batch_id)` is called after a batch is
    written to a fact table and before it is checkpointed.
    """
    refresh_facts(lake, raw_orders, raw_profiles, on_batch)
    publish_aggregates(lake)


def refresh_from(lake: Lakehouse, data_dir: str | None, full: bool = False) -> None:
    """Validate the raw tables in `data_dir` against their declared schemas, then refresh.

    A `full` refresh resets the fact tables and their checkpoints, restating every order with
    the current profiles. It is required whenever `data_dir` changes.
    """
    if data_dir:
        checks = (
            partial(validate_input_schema, lake.spark, data_dir, t)
            for t in (RAW_ORDERS, RAW_PROFILES)
        )
        run_concurrently(lake.spark, *checks)
    if full:
        lake.start_generation()
    refresh(
        lake,
        stream_working_orders(lake, data_dir),
        read_working_profiles(lake, data_dir),
    )


def stream_working_orders(lake: Lakehouse, data_dir: str | None) -> DataFrame:
    """Read the working copy of the raw orders as a stream.

    A working copy is the union of the rows appended to the lakehouse's raw table and the source
    table in `data_dir`, if given. The source table is neither modified nor copied.
    """
    lake.require_finished(RAW_ORDERS)
    lake_orders = lake.read_stream(RAW_ORDERS)
    return (
        lake_orders.union(stream_input(lake.spark, data_dir, RAW_ORDERS))
        if data_dir
        else lake_orders
    )


def read_working_profiles(lake: Lakehouse, data_dir: str | None) -> DataFrame:
    """Read the working copy of the raw profiles."""
    lake.folder(RAW_PROFILES).create()
    lake_profiles = lake.read(RAW_PROFILES)
    return (
        lake_profiles.union(read_input(lake.spark, data_dir, RAW_PROFILES))
        if data_dir
        else lake_profiles
    )


def refresh_facts(
    lake: Lakehouse,
    raw_orders: DataFrame,
    raw_profiles: DataFrame | None,
    on_batch: BatchHook | None = None,
    unmatched_apart: bool = False,
) -> None:
    """Refresh the silver layer: the customer dimension and the two chained fact tables."""
    steps = [partial(append_order_facts, lake, raw_orders, on_batch)]
    if raw_profiles is not None:
        steps.append(
            lambda: lake.replace(
                DIM_CUSTOMERS, definitions.get_latest_profiles(raw_profiles)
            )
        )
    run_concurrently(lake.spark, *steps)
    append_extended_orders(lake, on_batch, unmatched_apart)


def append_order_facts(
    lake: Lakehouse, raw_orders: DataFrame, on_batch: BatchHook | None = None
) -> None:
    """Clean and append new orders to `fct_orders`, recording the amount rule's pass/fail counts."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Rule counts are written last, so their presence marks the batch as complete.
        if not lake.has_batch(RULE_COUNTS, batch_id):
            observation = Observation()
            lake.append_batch(
                FCT_ORDERS,
                definitions.clean_orders(repartition_scan(batch), observation),
                batch_id,
            )
            rule_counts = lake.spark.range(1, numPartitions=1).selectExpr(
                f"'{definitions.VALID_AMOUNT.name}' AS rule_name",
                *(f"{count}L AS {name}" for name, count in observation.get.items()),
            )
            lake.append_batch(RULE_COUNTS, rule_counts, batch_id)
        if on_batch:
            on_batch(FCT_ORDERS, batch_id)

    process_available_batches(
        lake, FCT_ORDERS, raw_orders.drop("loaded_at"), write_batch
    )
    lake.register(RULE_COUNTS)


def append_extended_orders(
    lake: Lakehouse, on_batch: BatchHook | None = None, unmatched_apart: bool = False
) -> None:
    """Join new `fct_orders` rows to the stored dimension and append to `fct_orders_extended`.

    With `unmatched_apart`, orders in batch n with no matching profile are written as batch -1 - n.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not lake.has_batch(FCT_ORDERS_EXTENDED, batch_id):
            customers = lake.read(DIM_CUSTOMERS)
            unmatched_batch_id = -1 - batch_id
            enriched = definitions.enrich_orders(batch, customers, plain_scan=True)
            if (
                unmatched_apart
                or lake.batch_folder(FCT_ORDERS_EXTENDED, unmatched_batch_id).exists()
            ):
                # Set on the stream's own session. Concurrent writers let each task skip the sort.
                batch.sparkSession.conf.set(
                    "spark.sql.maxConcurrentOutputFileWriters", 3
                )
                lake.append_split_batch(
                    FCT_ORDERS_EXTENDED,
                    enriched,
                    batch_id,
                    "country IS NULL",
                    unmatched_batch_id,
                )
            else:
                lake.append_batch(FCT_ORDERS_EXTENDED, enriched, batch_id)
        if on_batch:
            on_batch(FCT_ORDERS_EXTENDED, batch_id)

    process_available_batches(
        lake, FCT_ORDERS_EXTENDED, lake.read_stream(FCT_ORDERS), write_batch
    )


def publish_aggregates(lake: Lakehouse) -> None:
    """Overwrite the monthly totals and the two semantic tables, unless the facts are unchanged."""
    marker_name = f"_facts_{lake.version(FCT_ORDERS_EXTENDED)}"
    markers = [
        lake.folder(t) / marker_name
        for t in (MONTHLY_STATS, CUSTOMER_SUMMARY, REGIONAL_AOV)
    ]
    if all(marker.exists() for marker in markers):
        return
    facts = lake.read(FCT_ORDERS_EXTENDED)
    monthly_stats = lake.replace(
        MONTHLY_STATS, definitions.aggregate_monthly_totals(facts)
    )
    run_concurrently(
        lake.spark,
        lambda: lake.replace(
            CUSTOMER_SUMMARY, definitions.build_customer_monthly_summary(monthly_stats)
        ),
        lambda: lake.replace(
            REGIONAL_AOV, definitions.build_regional_monthly_summary(monthly_stats)
        ),
    )
    for marker in markers:
        marker.touch()


def reconcile(lake: Lakehouse) -> DataFrame:
    """Return each table's row count, order count and revenue. Orders and revenue should match."""

    def summarize_table(table: Table) -> DataFrame:
        order_count_sql = "bigint(NULL)"
        revenue = F.expr("double(NULL)")
        if table in (FCT_ORDERS, FCT_ORDERS_EXTENDED):
            order_count_sql = "count(order_id)"
            revenue = money.exact_total("amount")
        elif table != DIM_CUSTOMERS:
            order_count_sql = "sum(total_order_count)"
            revenue = money.exact_total("total_order_amount")
        summary = lake.read(table).select(
            F.expr(f"'{table.layer}' AS layer"),
            F.expr(f"'{table.name}' AS table_name"),
            F.expr("count(*) AS n_rows"),
            F.expr(f"{order_count_sql} AS order_count"),
            revenue.alias("order_amount"),
        )
        return summary if table == DIM_CUSTOMERS else summary.fillna(0)

    return reduce(DataFrame.union, map(summarize_table, PUBLISHED_TABLES))
