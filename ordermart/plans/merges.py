"""Incremental merges into the customer dimension and the monthly totals."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.dates import month_start
from ordermart.operators.sizing import estimate_size_bytes
from ordermart.plans import definitions
from ordermart.schemas import (
    DIM_CUSTOMERS,
    MONTHLY_STATS,
    RAW_ORDERS,
    RAW_PROFILES,
    Table,
)
from ordermart.sources.change_log import ChangeLog
from ordermart.sources.inputs import read_input
from ordermart.sources.lakehouse import Lakehouse
from ordermart.streaming.loads import LAST_CUTOFF, LOAD_CUTOFFS, split_by_cutoffs

# Each month gets one customer hash bucket per this many bytes of stored totals and new orders.
BYTES_PER_BUCKET = 64 << 20
MAX_BUCKETS = 4096

CUSTOMER_CHANGES = Table(
    "silver",
    "dim_customer_changes",
    f"{DIM_CUSTOMERS.ddl}, load_no int, first_load int",
    "Each load's latest profile of the customers that it holds",
)
MERGED_MONTHLY_STATS = Table(
    "golden",
    "agg_customer_monthly_stats_merged",
    f"{MONTHLY_STATS.ddl}, last_load int, subtotal {money.SUBTOTAL_SCHEMA}",
    "Monthly customer totals kept by upserts, with the latest load that changed each row",
    partition_by="order_month",
)


def _deduplicate_profiles(versions: DataFrame) -> DataFrame:
    # Ties go to the earliest load, so `load_no` records when the profile last actually changed.
    sort_key = f"struct({', '.join(definitions.PROFILE_PRECEDENCE)}, -load_no AS earliness, load_no)"
    return (
        versions.groupBy("customer_id")
        .agg(
            F.expr(f"max({sort_key}) AS winner"),
            F.expr("min(first_load) AS first_load"),
        )
        .selectExpr("customer_id", "winner.*", "first_load")
    )


def upsert_profiles(lake: Lakehouse, raw_profiles: DataFrame, load_no: int) -> None:
    """Upsert a load of profile versions into the dimension, ignoring stale versions."""
    load_columns = dict.fromkeys(["load_no", "first_load"], F.lit(load_no))
    updates = definitions.clean_profiles(raw_profiles).withColumns(load_columns)
    ChangeLog(lake, CUSTOMER_CHANGES, _deduplicate_profiles).upsert(updates, load_no)
    lake.register(CUSTOMER_CHANGES)


def read_merged_customers(lake: Lakehouse) -> DataFrame:
    """Read the dimension maintained by `upsert_profiles`, with the latest load's `merge_action`."""
    last_load_no = max(lake.batches(CUSTOMER_CHANGES), default=0)
    merge_action = f"""CASE {last_load_no} WHEN first_load THEN 'inserted' WHEN load_no THEN 'updated'
                                   ELSE 'unchanged' END AS merge_action"""
    customers = ChangeLog(lake, CUSTOMER_CHANGES, _deduplicate_profiles).read()
    return customers.selectExpr(*DIM_CUSTOMERS.columns, merge_action)


def dim_customers_upsert(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_CUTOFF
) -> DataFrame:
    """Write the dimension as of `cutoff`, then upsert the profile versions loaded since.

    The second load is replayed, which has no effect because the upsert is idempotent.
    """
    lake = Lakehouse.scratch(spark)
    initial, incremental = split_by_cutoffs(
        read_input(spark, data_dir, RAW_PROFILES), [cutoff]
    )
    for load_no, load in ((1, initial), (2, incremental), (2, incremental)):
        upsert_profiles(lake, load, load_no)
    return read_merged_customers(lake)


def _merge_totals(stored: DataFrame, arrived: DataFrame, shares: int) -> DataFrame:
    combined = stored.unionByName(arrived, allowMissingColumns=True)
    # A single shuffle serves both the aggregation and the month-partitioned write.
    combined = combined.withColumn(
        "share", F.expr(f"pmod(hash(customer_id), {shares})")
    )
    partition_keys = "order_month", "share"
    grouped = combined.repartition(*partition_keys).groupBy(
        *partition_keys, *definitions.CUSTOMER_KEYS
    )
    totals = definitions.sum_subtotals(grouped, F.expr("max(last_load) AS last_load"))
    return totals.withColumn("total_order_amount", money.subtotal_value("subtotal"))


def merge_order_load(
    lake: Lakehouse, raw_orders: DataFrame, customers: DataFrame, load_no: int
) -> None:
    """Merge a load of orders into the monthly totals, rewriting only the affected partitions.

    The load is skipped if `load_no` has already been merged.
    """
    # With one profile per customer, pre-aggregating gives the same result and shrinks the join.
    month = month_start("order_date").alias("order_month")
    totals = definitions.aggregate_order_subtotals(
        definitions.clean_orders(raw_orders), month, "customer_id"
    )
    enriched = totals.join(
        customers.select(*definitions.CUSTOMER_KEYS), "customer_id", "left"
    )
    updates = enriched.withColumn("last_load", F.lit(load_no))
    lake.folder(MERGED_MONTHLY_STATS).create()
    size_bytes = estimate_size_bytes(raw_orders) + estimate_size_bytes(
        lake.read(MERGED_MONTHLY_STATS)
    )
    merge_fn = partial(
        _merge_totals, shares=min(size_bytes // BYTES_PER_BUCKET + 1, MAX_BUCKETS)
    )
    lake.merge_batch(MERGED_MONTHLY_STATS, updates, merge_fn, load_no)


def monthly_stats_merge(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = LOAD_CUTOFFS
) -> DataFrame:
    """Build the monthly totals incrementally. The last load is replayed, which has no effect."""
    lake = Lakehouse.scratch(spark)
    profiles = read_input(spark, data_dir, RAW_PROFILES)
    customers = lake.replace(DIM_CUSTOMERS, definitions.get_latest_profiles(profiles))
    loads = list(
        enumerate(
            split_by_cutoffs(read_input(spark, data_dir, RAW_ORDERS), cutoffs), start=1
        )
    )
    for load_no, load in [*loads, loads[-1]]:
        merge_order_load(lake, load, customers, load_no)
    return lake.read(MERGED_MONTHLY_STATS).drop("subtotal")
