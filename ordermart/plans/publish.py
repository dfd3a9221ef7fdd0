"""Jobs that publish tables from the raw inputs in a data directory and return the stored result.

Each job writes to `lake`, or to a new scratch lakehouse if none is given. Rerunning a job on the
same lakehouse overwrites its table, except for the two fact jobs, which append only new orders.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans import definitions, refresh
from ordermart.plans.mart import Mart
from ordermart.schemas import (
    CUSTOMER_SUMMARY,
    DIM_CUSTOMERS,
    FCT_ORDERS,
    FCT_ORDERS_EXTENDED,
    MONTHLY_STATS,
    RAW_ORDERS,
    REGIONAL_AOV,
    Table,
)
from ordermart.session import run_concurrently
from ordermart.sources.inputs import read_input
from ordermart.sources.lakehouse import Lakehouse

ACCEPTED_ORDERS = Table(
    "audit",
    "accepted_orders",
    FCT_ORDERS.ddl,
    "The raw orders that passed the latest audit",
)
QUARANTINED_ORDERS = Table(
    "audit",
    "quarantined_orders",
    f"{RAW_ORDERS.ddl}, rule_name string, reason string",
    "Raw orders that break a quality rule, with the reason",
)


def _publish_table(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None, table: Table
) -> DataFrame:
    return (lake or Lakehouse.scratch(spark)).replace(
        table, Mart.from_raw(spark, data_dir)[table]
    )


def dim_customers(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish each customer's latest profile, with a validated email and normalized country."""
    return _publish_table(spark, data_dir, lake, DIM_CUSTOMERS)


def fct_orders(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Stream raw orders into the fact table, dropping invalid amounts and parsing dates."""
    lake = lake or Lakehouse.scratch(spark)
    refresh.append_order_facts(lake, refresh.stream_working_orders(lake, data_dir))
    return lake.read(FCT_ORDERS)


def fct_orders_extended(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Stream the order facts into the wide table, with each customer's name, email and country."""
    lake = lake or Lakehouse.scratch(spark)
    raw_orders = refresh.stream_working_orders(lake, data_dir)
    refresh.refresh_facts(
        lake, raw_orders, refresh.read_working_profiles(lake, data_dir)
    )
    return lake.read(FCT_ORDERS_EXTENDED)


def agg_customer_monthly_stats(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the order count and exact revenue per customer and month."""
    return _publish_table(spark, data_dir, lake, MONTHLY_STATS)


def sem_customer_transaction_summary(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the monthly customer totals with their average order value."""
    return _publish_table(spark, data_dir, lake, CUSTOMER_SUMMARY)


def sem_regional_monthly_aov(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the order count, revenue and average order value per country and month."""
    return _publish_table(spark, data_dir, lake, REGIONAL_AOV)


def full_refresh(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild all six tables and return the row count, order count and revenue of each."""
    lake = lake or Lakehouse.scratch(spark)
    refresh.refresh_from(lake, data_dir, full=True)
    return refresh.reconcile(lake)


def get_rejected_orders(raw_orders: DataFrame) -> DataFrame:
    """Return raw orders that fail the amount rule, with a reason. Non-finite amounts become null."""
    is_non_finite = "(isnan(amount) OR abs(amount) = double('Infinity'))"
    reason = f"""CASE WHEN amount IS NULL THEN 'missing' WHEN {is_non_finite} THEN 'not_finite'
                      WHEN amount = 0 THEN 'zero' ELSE 'negative' END"""
    return raw_orders.filter(definitions.VALID_AMOUNT.violation).withColumns(
        {
            "rule_name": F.lit(definitions.VALID_AMOUNT.name),
            "reason": F.expr(reason),
            "amount": F.expr(f"IF({is_non_finite}, NULL, amount)"),
        }
    )


def order_quarantine(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Split raw orders into accepted and quarantined tables so rejected orders can be corrected.

    Raises if the two tables' row counts do not sum to the input count. Returns the rejected orders.
    """
    lake = lake or Lakehouse.scratch(spark)
    raw_orders = read_input(spark, data_dir, RAW_ORDERS)
    n_read, n_accepted, n_rejected = run_concurrently(
        spark,
        raw_orders.count,
        lambda: lake.replace(
            ACCEPTED_ORDERS, definitions.clean_orders(raw_orders)
        ).count(),
        lambda: lake.replace(
            QUARANTINED_ORDERS, get_rejected_orders(raw_orders)
        ).count(),
    )
    if n_accepted + n_rejected != n_read:
        raise RuntimeError(
            f"Of {n_read} orders, {n_accepted} were kept and {n_rejected} rejected"
        )
    return lake.read(QUARANTINED_ORDERS)
