"""Transformations that define the six published tables, shared by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Observation
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.cleaning import clean_email, standardize_country
from ordermart.functions.dates import month_start, parse_date_multi
from ordermart.operators.expectations import Expectation, expect_or_drop
from ordermart.operators.joins import left_join_lookup
from ordermart.operators.selection import latest_per_key
from ordermart.schemas import CUSTOMER_SUMMARY, DIM_CUSTOMERS

# Spark sorts NaN above infinity, so the upper bound rules out both.
VALID_AMOUNT = Expectation("valid_amount", "amount > 0 AND amount < double('Infinity')")

CUSTOMER_ATTRIBUTES = ("customer_name", "email", "country")
PROFILE_PRECEDENCE = ("created_ts", *CUSTOMER_ATTRIBUTES)
CUSTOMER_KEYS = ("country", "customer_id", "customer_name")


def clean_profiles(raw_profiles: DataFrame) -> DataFrame:
    """Validate the email and standardize the country of every profile version."""
    cleaned_cols = {
        "email": clean_email("email"),
        "country": standardize_country("country"),
    }
    return raw_profiles.selectExpr(*DIM_CUSTOMERS.columns).withColumns(cleaned_cols)


def get_latest_profiles(raw_profiles: DataFrame) -> DataFrame:
    """Build the customer dimension from each customer's latest cleaned profile, kept intact."""
    return latest_per_key(
        clean_profiles(raw_profiles), ["customer_id"], PROFILE_PRECEDENCE
    )


def clean_orders(
    raw_orders: DataFrame,
    observation: Observation | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build order facts from records with a valid amount, passing through the columns in `keep`.

    All statuses are included and nothing is deduplicated. Unparseable dates become null.
    """
    return expect_or_drop(raw_orders, VALID_AMOUNT, observation).select(
        "order_id",
        "customer_id",
        "amount",
        "status",
        parse_date_multi("order_dt").alias("order_date"),
        *keep,
    )


def enrich_orders(
    orders: DataFrame, customers: DataFrame, plain_scan: bool = False
) -> DataFrame:
    """Add the customer's name, email and country to each order, or nulls if no profile matches."""
    attributes = customers.selectExpr("customer_id", *CUSTOMER_ATTRIBUTES)
    enriched = left_join_lookup(
        orders, attributes, "customer_id", spread_by="amount", plain_scan=plain_scan
    )
    return enriched.selectExpr(*orders.columns, *CUSTOMER_ATTRIBUTES)


def aggregate_monthly_totals(
    orders: DataFrame, keys: Sequence[str] = CUSTOMER_KEYS
) -> DataFrame:
    """Count non-null order IDs and compute the exact sum of all amounts, by month and `keys`."""
    totals = aggregate_order_subtotals(
        orders, month_start("order_date").alias("order_month"), *keys
    )
    return totals.withColumn(
        "total_order_amount", money.subtotal_value("subtotal")
    ).drop("subtotal")


def aggregate_order_subtotals(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Count non-null order IDs and compute a mergeable `subtotal` of all amounts, by `keys`."""
    return orders.groupBy(*keys).agg(
        F.expr("count(order_id) AS total_order_count"),
        money.subtotal("amount").alias("subtotal"),
    )


def sum_subtotals(grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
    """Sum the grouped output of `aggregate_order_subtotals` and compute any `extra_aggs`."""
    return grouped.agg(
        F.expr("sum(total_order_count) AS total_order_count"),
        money.merge_subtotals("subtotal").alias("subtotal"),
        *extra_aggs,
    )


def with_rounded_metrics(subtotals: DataFrame) -> DataFrame:
    """Add the rounded `total_order_amount` and `aov` to `order_subtotals`."""
    return subtotals.withColumns(
        {
            "total_order_amount": money.rounded_subtotal_value("subtotal"),
            "aov": money.rounded_subtotal_value("subtotal", "total_order_count"),
        }
    )


def weighted_rollup(totals: DataFrame, keys: Sequence[str], avg_col: str) -> DataFrame:
    """Roll totals up to `keys`. `avg_col` is a ratio of sums, not an average of averages."""
    return (
        totals.groupBy(*keys)
        .agg(
            F.expr("sum(total_order_count) AS total_order_count"),
            money.subtotal("total_order_amount").alias("subtotal"),
        )
        .transform(with_rounded_metrics)
        .selectExpr(
            *keys, "total_order_count", "total_order_amount", f"aov AS {avg_col}"
        )
    )


def build_customer_monthly_summary(monthly_stats: DataFrame) -> DataFrame:
    """Build the customer semantic table by adding average order value to the monthly totals."""
    avg_order_value = money.rounded_ratio("total_order_amount", "total_order_count")
    summary = monthly_stats.withColumn("avg_order_value", avg_order_value)
    return summary.selectExpr(*CUSTOMER_SUMMARY.columns)


def build_regional_monthly_summary(monthly_stats: DataFrame) -> DataFrame:
    """Build the regional semantic table by rolling the monthly totals up to country and month."""
    return weighted_rollup(monthly_stats, ["country", "order_month"], "aov")
