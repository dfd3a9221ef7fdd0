"""Typed queries for totals by customer and by region.

Filter values are compared as data and never interpolated into SQL. A missing or empty list means
no filter. Months use the format yyyy-MM.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.dates import month_label
from ordermart.operators.ordered import with_exclusive_running_total
from ordermart.operators.selection import filter_in, filter_months
from ordermart.plans.definitions import weighted_rollup
from ordermart.plans.mart import Mart
from ordermart.schemas import CUSTOMER_SUMMARY, REGIONAL_AOV

ALL_MONTHS = "ALL"
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "country")


def customer_totals(
    mart: Mart,
    customer_ids: Sequence[str] | None = None,
    customer_names: Sequence[str] | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows of `customer_summary`, unsorted."""
    monthly_totals = filter_in(
        mart[CUSTOMER_SUMMARY], customer_id=customer_ids, customer_name=customer_names
    )
    if months:
        # The table already has one row per customer and month.
        rounded_amount = money.rounded_ratio("total_order_amount", "1")
        return filter_months(monthly_totals, months).withColumns(
            {
                "order_month": month_label("order_month"),
                "total_order_amount": rounded_amount,
            }
        )
    all_time_totals = weighted_rollup(
        monthly_totals, CUSTOMER_COLUMNS, "avg_order_value"
    )
    labelled_totals = all_time_totals.withColumn("order_month", F.lit(ALL_MONTHS))
    return labelled_totals.selectExpr(*CUSTOMER_SUMMARY.columns)


def sort_by_revenue(totals: DataFrame) -> DataFrame:
    """Sort customer totals by revenue descending, with deterministic tie-breaking."""
    return totals.orderBy(
        F.desc("total_order_amount"), *CUSTOMER_COLUMNS, "order_month"
    )


def compute_spend_ranks(totals: DataFrame, *keys: str) -> DataFrame:
    """Compute `spend_rank` per `keys` and amount: 1 plus the number of rows with a greater amount.

    A plain window would process a whole group in a single task. Distinct amounts are ranked
    instead, in buckets of width 1,000, each holding at most 100,000 amounts at cent precision.
    """
    amount_counts = totals.groupBy(*keys, "total_order_amount").count()
    sort_key = "-total_order_amount"
    bucket = "floor(-total_order_amount / 1000)"
    ranked = with_exclusive_running_total(
        amount_counts, "ahead", "count", keys, sort_key, bucket
    )
    return ranked.selectExpr(*keys, "total_order_amount", "ahead + 1 AS spend_rank")


def customer_summary(
    mart: Mart,
    customer_ids: Sequence[str] | None = None,
    customer_names: Sequence[str] | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Return order count, revenue and average order value per customer, highest revenue first.

    Customers match on either id or name. With `months`, there is one row per customer and month.
    Otherwise each customer has one all-time row whose `order_month` is 'ALL'.
    """
    return sort_by_revenue(customer_totals(mart, customer_ids, customer_names, months))


def regional_totals(
    mart: Mart,
    countries: Sequence[str] | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows of `regional_summary`, unsorted."""
    monthly_totals = filter_months(
        filter_in(mart[REGIONAL_AOV], country=countries), months
    )
    aov = money.rounded_ratio("total_order_amount", "total_order_count")
    return monthly_totals.withColumns(
        {"order_month": month_label("order_month"), "aov": aov}
    )


def regional_summary(
    mart: Mart,
    countries: Sequence[str] | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Return order count, revenue and average order value, sorted by country and month.

    The average is computed from the rounded revenue, so it can be verified from the row itself.
    """
    return regional_totals(mart, countries, months).orderBy("country", "order_month")
