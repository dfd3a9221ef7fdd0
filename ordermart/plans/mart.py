"""A single read interface to the six published tables."""

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from ordermart.operators.sizing import repartition_scan, tasks_for_scan
from ordermart.plans import definitions
from ordermart.schemas import (
    CUSTOMER_SUMMARY,
    DIM_CUSTOMERS,
    FCT_ORDERS,
    FCT_ORDERS_EXTENDED,
    MONTHLY_STATS,
    RAW_ORDERS,
    RAW_PROFILES,
    REGIONAL_AOV,
    Table,
)
from ordermart.sources.inputs import read_input
from ordermart.sources.lakehouse import Lakehouse
from ordermart.sources.storage import Folder, snapshot


class Mart:
    """Exposes each published table as `mart[table]`, read from storage or derived on the fly."""

    def __init__(self, loader: Callable[[Table], DataFrame], derived: bool = False):
        self._load, self._derived = loader, derived

    def __getitem__(self, table: Table) -> DataFrame:
        return self._load(table)

    def customer_subtotals(self, *keys: Column | str) -> DataFrame:
        """Aggregate the wide table into order subtotals by customer, country and `keys`.

        The result is partitioned by customer, and the partition count scales with order volume.
        """
        n_tasks = tasks_for_scan(self[FCT_ORDERS])
        if not self._derived:
            orders = self[FCT_ORDERS_EXTENDED]
            totals = definitions.aggregate_order_subtotals(
                orders, "customer_id", "country", *keys
            )
            return totals.repartition(n_tasks, "customer_id")
        totals = definitions.aggregate_order_subtotals(
            self[FCT_ORDERS], "customer_id", *keys
        )
        countries = self[DIM_CUSTOMERS].select("customer_id", "country")
        return totals.repartition(n_tasks, "customer_id").join(
            countries, "customer_id", "left"
        )

    def customer_names(self) -> DataFrame:
        """Return (ID, name) pairs, including every pair with a name in the customer summary.

        Stored orders retain the name as of processing time, which may not be in the dimension.
        """
        if not self._derived:
            return (
                self[CUSTOMER_SUMMARY].select("customer_id", "customer_name").distinct()
            )
        return self[DIM_CUSTOMERS].select("customer_id", "customer_name")

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, shared: Collection[Table] = ()
    ) -> "Mart":
        """Open a mart at `location`, either a lakehouse root or a directory of raw tables."""
        if (Folder(spark, location) / REGIONAL_AOV.layer).exists():
            return cls.stored(Lakehouse(spark, location))
        return cls.from_raw(spark, location, shared)

    @classmethod
    def stored(cls, lake: Lakehouse) -> "Mart":
        """Return a mart backed by the stored tables as of the latest refresh."""
        return cls(lake.read)

    @classmethod
    def from_raw(
        cls, spark: SparkSession, data_dir: str, shared: Collection[Table] = ()
    ) -> "Mart":
        """Return a mart of lazy plans over the raw tables, equivalent to a full refresh.

        Tables in `shared`, which a query reads more than once, are materialized on first use.
        """

        def build_monthly_stats() -> DataFrame:
            # With one profile per customer, aggregating before the join gives the same result
            # and avoids skew by reducing each customer to one row per month.
            totals = definitions.aggregate_monthly_totals(
                mart[FCT_ORDERS], ["customer_id"]
            )
            enriched = totals.join(mart[DIM_CUSTOMERS], "customer_id", "left")
            return enriched.selectExpr(*MONTHLY_STATS.columns)

        def read_raw(table: Table) -> DataFrame:
            return read_input(spark, data_dir, table)

        def build_order_facts() -> DataFrame:
            orders = read_raw(RAW_ORDERS)
            return definitions.clean_orders(
                repartition_scan(orders) if FCT_ORDERS in shared else orders
            )

        @cache
        def load(table: Table) -> DataFrame:
            return snapshot(builders[table]()) if table in shared else builders[table]()

        builders = {
            DIM_CUSTOMERS: lambda: definitions.get_latest_profiles(
                read_raw(RAW_PROFILES)
            ),
            FCT_ORDERS: build_order_facts,
            FCT_ORDERS_EXTENDED: lambda: definitions.enrich_orders(
                mart[FCT_ORDERS], mart[DIM_CUSTOMERS]
            ),
            MONTHLY_STATS: build_monthly_stats,
            CUSTOMER_SUMMARY: lambda: definitions.build_customer_monthly_summary(
                mart[MONTHLY_STATS]
            ),
            REGIONAL_AOV: lambda: definitions.build_regional_monthly_summary(
                mart[MONTHLY_STATS]
            ),
        }
        mart = cls(load, derived=True)
        return mart
