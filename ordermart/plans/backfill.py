"""Backfill jobs that rebuild the tables by replaying historical loads, one refresh per load.

They report per-refresh metrics, show restatements caused by late-arriving orders, and verify
recovery from an interrupted refresh. Each runs in its own scratch lakehouse.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.dates import month_label, month_start
from ordermart.operators.joins import left_join_lookup
from ordermart.plans import definitions
from ordermart.plans.refresh import RULE_COUNTS, BatchHook, refresh, refresh_facts
from ordermart.schemas import (
    FCT_ORDERS,
    FCT_ORDERS_EXTENDED,
    RAW_ORDERS,
    RAW_PROFILES,
    REGIONAL_AOV,
    Table,
)
from ordermart.sources.inputs import read_input
from ordermart.sources.lakehouse import Lakehouse
from ordermart.sources.storage import snapshot
from ordermart.streaming.loads import (
    LAST_CUTOFF,
    LOAD_CUTOFFS,
    append_incremental_loads,
    split_by_cutoffs,
    stream_in_batches,
)


class RefreshLog:
    """Maps batch IDs to refresh numbers, to trace stored rows to the refresh that wrote them."""

    def __init__(self, lake: Lakehouse):
        self._lake = lake
        self._refresh_of_batch = {FCT_ORDERS: {}, FCT_ORDERS_EXTENDED: {}}
        self._refresh_of_batch[RULE_COUNTS] = self._refresh_of_batch[FCT_ORDERS]

    def recorder(self, refresh_no: int) -> BatchHook:
        def record(table: Table, batch_id: int) -> None:
            self._refresh_of_batch[table].setdefault(batch_id, refresh_no)

        return record

    def read(self, table: Table) -> DataFrame:
        """Read the table and add each row's `refresh_no`."""
        map_entries = [
            f"{batch_id}L, {number}"
            for batch_id, number in self._refresh_of_batch[table].items()
        ]
        refresh_no = (
            f"map({', '.join(map_entries)})[batch_id]" if map_entries else "int(NULL)"
        )
        df = self._lake.read(table, "batch_id")
        return df.selectExpr(*table.columns, f"{refresh_no} AS refresh_no")


def incremental_refresh(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = LOAD_CUTOFFS
) -> DataFrame:
    """Refresh the fact tables after each load, then once more with no new data.

    Returns one row per refresh with the counts of rows read, dropped and appended, and the wide
    table's resulting size. The dimension is built once, from all profiles.
    """
    lake = Lakehouse.scratch(spark)
    log = RefreshLog(lake)
    profiles = read_input(spark, data_dir, RAW_PROFILES)
    noop_refresh_no = len(cutoffs) + 2
    for refresh_no in chain(
        append_incremental_loads(lake, data_dir, RAW_ORDERS, cutoffs), [noop_refresh_no]
    ):
        new_profiles = profiles if refresh_no == 1 else None
        refresh_facts(
            lake, lake.read_stream(RAW_ORDERS), new_profiles, log.recorder(refresh_no)
        )

    read_metrics = (
        log.read(RULE_COUNTS)
        .groupBy("refresh_no")
        .agg(
            F.expr("sum(rows_kept + rows_dropped) AS rows_read"),
            F.expr("sum(rows_dropped) AS rows_dropped"),
        )
    )
    append_metrics = (
        log.read(FCT_ORDERS_EXTENDED)
        .groupBy("refresh_no")
        .agg(
            F.expr("count(*) AS rows_appended"),
            F.expr("count_if(country IS NULL) AS rows_unmatched"),
            money.subtotal("amount").alias("amount"),
        )
    )
    cumulative_window = "OVER (ORDER BY refresh_no)"
    return (
        spark.range(1, noop_refresh_no + 1, numPartitions=1)
        .selectExpr("int(id) AS refresh_no")
        .join(read_metrics, "refresh_no", "left")
        .join(append_metrics, "refresh_no", "left")
        .withColumn("total_rows", F.expr(f"sum(rows_appended) {cumulative_window}"))
        .withColumn("amount", money.merge_subtotals("amount", cumulative_window))
        .withColumn("total_amount", money.subtotal_value("amount"))
        .drop("amount")
        .fillna(0)
    )


def get_profiles_as_of(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Return all profile versions loaded as of each refresh."""
    profiles = read_input(spark, data_dir, RAW_PROFILES)
    return [
        *(split_by_cutoffs(profiles, [cutoff])[0] for cutoff in sorted(cutoffs)),
        profiles,
    ]


def stream_enrich(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = LOAD_CUTOFFS
) -> DataFrame:
    """Build the wide table incrementally, tagging each order with the refresh that processed it.

    Each refresh rebuilds the dimension from the profiles loaded so far. A late-arriving profile
    never updates or backfills an order that is already stored.
    """
    lake = Lakehouse.scratch(spark)
    log = RefreshLog(lake)
    profile_snapshots = get_profiles_as_of(spark, data_dir, cutoffs)
    for refresh_no, profiles in zip(
        append_incremental_loads(lake, data_dir, RAW_ORDERS, cutoffs), profile_snapshots
    ):
        refresh_facts(
            lake, lake.read_stream(RAW_ORDERS), profiles, log.recorder(refresh_no)
        )
    return log.read(FCT_ORDERS_EXTENDED)


def compute_restatement(extended_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate monthly orders and revenue where the stored and current customer country differ."""
    stored = extended_orders.selectExpr(
        "customer_id",
        "amount",
        "trunc(order_date, 'MM') AS order_month",
        "country AS stored_country",
    )
    current = customers.selectExpr("customer_id", "country AS current_country")
    return (
        left_join_lookup(stored, current, "customer_id")
        .filter("stored_country IS DISTINCT FROM current_country")
        .groupBy("order_month", "stored_country", "current_country")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT customer_id) AS n_customers"),
            money.rounded_total("amount").alias("moved_amount"),
        )
        .withColumn("order_month", month_label("order_month"))
    )


def full_refresh_restatement(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = LOAD_CUTOFFS
) -> DataFrame:
    """Compute how much revenue a full refresh would reattribute between countries.

    Derives the `stream_enrich` history in one batch, without materializing it. For a live
    lakehouse, pass its wide table and dimension to `compute_restatement`.
    """
    loads = split_by_cutoffs(read_input(spark, data_dir, RAW_ORDERS), cutoffs)
    profile_snapshots = get_profiles_as_of(spark, data_dir, cutoffs)
    dimensions = [
        definitions.get_latest_profiles(profiles) for profiles in profile_snapshots
    ]
    # The last load was enriched with the current dimension, so its orders cannot be restated.
    history = [
        definitions.enrich_orders(definitions.clean_orders(load), dimension)
        for load, dimension in zip(loads[:-1], dimensions)
    ]
    return compute_restatement(reduce(DataFrame.union, history), dimensions[-1])


def join_regional_metrics(regional: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add `metrics` to each regional row with a null-safe left join on country and month."""
    join_condition = F.expr(
        "r.country <=> o.country AND r.order_month <=> o.order_month"
    )
    metric_cols = [
        f"o.{name}"
        for name in metrics.columns
        if name not in ("country", "order_month")
    ]
    joined = regional.alias("r").join(metrics.alias("o"), join_condition, "left")
    return joined.selectExpr("r.*", *metric_cols)


def compare_publications(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Join each regional row to its previous version and label it new, restated or unchanged."""
    previous_metrics = previous.selectExpr(
        "country",
        "order_month",
        "total_order_count AS previous_count",
        "total_order_amount AS previous_amount",
        "aov AS previous_aov",
    )
    change_kind = """
        CASE WHEN previous_count IS NULL THEN 'new'
             WHEN total_order_count != previous_count OR total_order_amount != previous_amount
                 THEN 'restated'
             ELSE 'unchanged' END"""
    return join_regional_metrics(current, previous_metrics).withColumn(
        "change_kind", F.expr(change_kind)
    )


def late_order_refresh(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_CUTOFF
) -> DataFrame:
    """Refresh at `cutoff` and again after the final load, then compare the regional metrics."""
    lake = Lakehouse.scratch(spark)
    loads = append_incremental_loads(lake, data_dir, RAW_ORDERS, [cutoff])
    next(loads)
    refresh(
        lake, lake.read_stream(RAW_ORDERS), read_input(spark, data_dir, RAW_PROFILES)
    )
    previous = snapshot(lake.read(REGIONAL_AOV))
    next(loads)
    refresh(lake, lake.read_stream(RAW_ORDERS), raw_profiles=None)
    return compare_publications(lake.read(REGIONAL_AOV), previous)


class RefreshInterrupted(Exception):
    """Raised to deliberately interrupt a refresh."""


def interrupt_at(target: Table, table: Table, batch_id: int) -> None:
    """Interrupt the refresh after a batch is written to `target`. Bind it to get a batch hook."""
    if table == target:
        raise RefreshInterrupted(
            f"Stopped on purpose after batch {batch_id} of {table.name}"
        )


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test failure recovery by interrupting and restarting a refresh twice.

    The first interruption leaves `fct_orders` partially loaded. The second occurs between writing
    a batch to the wide table and committing its progress. Returns the regional table with each
    row's stored order count; the result must match that of an uninterrupted refresh.
    """
    lake = Lakehouse.scratch(spark)
    raw_orders = stream_in_batches(spark, data_dir, RAW_ORDERS, batches=2)
    run_refresh = partial(
        refresh, lake, raw_orders, read_input(spark, data_dir, RAW_PROFILES)
    )
    for table in (FCT_ORDERS, FCT_ORDERS_EXTENDED):
        try:
            run_refresh(on_batch=partial(interrupt_at, table))
        except RefreshInterrupted:
            continue
        if not lake.read(FCT_ORDERS).isEmpty():
            raise RuntimeError(
                f"The drill did not stop at {table.name}, and so proves nothing"
            )
    run_refresh()

    stored_order_counts = (
        lake.read(FCT_ORDERS_EXTENDED)
        .groupBy("country", month_start("order_date").alias("order_month"))
        .agg(F.expr("count(*) AS n_rows"))
    )
    return join_regional_metrics(lake.read(REGIONAL_AOV), stored_order_counts)
