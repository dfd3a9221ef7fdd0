"""Backfill customer attributes on stored orders whose profile arrived late.

Only unmatched orders are updated, each at most once, so no other history is restated.
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import month_start
from ordermart.plans.backfill import join_regional_metrics, get_profiles_as_of
from ordermart.plans.definitions import CUSTOMER_ATTRIBUTES, enrich_orders
from ordermart.plans.refresh import publish_aggregates, refresh_facts
from ordermart.schemas import (
    DIM_CUSTOMERS,
    FCT_ORDERS_EXTENDED,
    RAW_ORDERS,
    REGIONAL_AOV,
    Table,
)
from ordermart.sources.lakehouse import Lakehouse
from ordermart.sources.storage import Folder, temporary_snapshot
from ordermart.streaming.loads import LOAD_CUTOFFS, append_incremental_loads

REPAIRED_ORDERS = Table(
    "audit",
    "repaired_orders",
    f"{FCT_ORDERS_EXTENDED.ddl}, order_batch bigint",
    "The stored orders that were given a profile which arrived after them, per repair",
    restatable=True,
)

_ORDER_BATCHES_SQL = "sort_array(collect_set(order_batch)) AS order_batches"


def refresh_and_repair(
    lake: Lakehouse, raw_orders: DataFrame, raw_profiles: DataFrame
) -> None:
    """Refresh all tables and repair unmatched orders. Safe to retry after a failure at any point.

    Unmatched orders are written to separate batches to minimize the data a repair rewrites.
    """
    existing_batches = set(lake.batches(FCT_ORDERS_EXTENDED))
    refresh_facts(lake, raw_orders, raw_profiles, unmatched_apart=True)
    repair_orders(
        lake, up_to_date=set(lake.batches(FCT_ORDERS_EXTENDED)) - existing_batches
    )
    publish_aggregates(lake)


def repair_orders(lake: Lakehouse, up_to_date: Collection[int] = ()) -> None:
    """Backfill customer attributes on unmatched orders whose customer is now in the dimension.

    `REPAIRED_ORDERS` acts as a write-ahead log: each repair is recorded first and applied from that
    record, so the next run completes an interrupted repair. Batches in `up_to_date` have already
    been joined to the current dimension and are skipped.
    """
    repair_numbers = lake.batches(REPAIRED_ORDERS)
    if repair_numbers and not _completion_marker(lake, repair_numbers[-1]).exists():
        (order_batches,) = (
            _read_repair_record(lake, repair_numbers[-1])
            .selectExpr(_ORDER_BATCHES_SQL)
            .first()
        )
        _apply_repair(lake, repair_numbers[-1], order_batches)
    if set(lake.batches(FCT_ORDERS_EXTENDED)).difference(up_to_date):
        stored_orders = lake.read(FCT_ORDERS_EXTENDED, "batch_id")
        _run_repair(
            lake,
            len(repair_numbers),
            stored_orders.filter(~F.col("batch_id").isin(list(up_to_date))),
        )
    lake.register(REPAIRED_ORDERS)


def _run_repair(lake: Lakehouse, repair_no: int, stored_orders: DataFrame) -> None:
    orders = stored_orders.withColumnRenamed("batch_id", "order_batch")
    observation = Observation()
    matched = _rejoin_unmatched_orders(orders, lake.read(DIM_CUSTOMERS)).filter(
        "country IS NOT NULL"
    )
    with temporary_snapshot(
        matched.observe(observation, F.expr(_ORDER_BATCHES_SQL))
    ) as matched_snapshot:
        if order_batches := observation.get["order_batches"]:
            lake.append_batch(REPAIRED_ORDERS, matched_snapshot, repair_no)
            _apply_repair(lake, repair_no, order_batches)


def _rejoin_unmatched_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return enrich_orders(
        orders.filter("country IS NULL").drop(*CUSTOMER_ATTRIBUTES), customers
    )


def _backfill_customer_attributes(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orders.filter("country IS NOT NULL").unionByName(
        _rejoin_unmatched_orders(orders, customers)
    )


def _read_repair_record(lake: Lakehouse, repair_no: int) -> DataFrame:
    return lake.read(REPAIRED_ORDERS, "batch_id").filter(f"batch_id = {repair_no}")


def _completion_marker(lake: Lakehouse, repair_no: int) -> Folder:
    return lake.progress(REPAIRED_ORDERS) / "finished" / repair_no


def _apply_repair(
    lake: Lakehouse, repair_no: int, order_batches: Sequence[int]
) -> None:
    repair_record = _read_repair_record(lake, repair_no)
    backfill_fn = partial(
        _backfill_customer_attributes,
        customers=repair_record.select("customer_id", *CUSTOMER_ATTRIBUTES).distinct(),
    )
    for batch_id in order_batches:
        lake.rewrite_batch(
            FCT_ORDERS_EXTENDED, batch_id, backfill_fn, f"repair_{repair_no}"
        )
    _completion_marker(lake, repair_no).touch()


def late_profile_repair(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = LOAD_CUTOFFS
) -> DataFrame:
    """Refresh and repair after each load, and return the regional table with repaired order counts.

    The final repair runs twice; the second run is a no-op.
    """
    lake = Lakehouse.scratch(spark)
    profiles_by_load = get_profiles_as_of(spark, data_dir, cutoffs)
    for _, profiles in zip(
        append_incremental_loads(lake, data_dir, RAW_ORDERS, cutoffs), profiles_by_load
    ):
        refresh_and_repair(lake, lake.read_stream(RAW_ORDERS), profiles)
    repair_orders(lake)
    publish_aggregates(lake)

    repaired_counts = (
        lake.read(REPAIRED_ORDERS)
        .groupBy("country", month_start("order_date").alias("order_month"))
        .agg(F.expr("count(*) AS n_repaired"))
    )
    return join_regional_metrics(lake.read(REGIONAL_AOV), repaired_counts).fillna(
        {"n_repaired": 0}
    )
