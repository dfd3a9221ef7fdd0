"""Predefined queries for the most common business questions.

`location` is a lakehouse root or a directory of raw tables. Defaults match the sample questions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import quarter_months, year_months
from ordermart.operators.selection import filter_months, top_n
from ordermart.plans.definitions import weighted_rollup
from ordermart.plans.mart import Mart
from ordermart.schemas import CUSTOMER_SUMMARY, REGIONAL_AOV
from ordermart.serving.summaries import (
    CUSTOMER_COLUMNS,
    sort_by_revenue,
    customer_summary,
    customer_totals,
    regional_summary,
    compute_spend_ranks,
)
from ordermart.sources.storage import snapshot


def customer_summary_all_time(spark: SparkSession, location: str) -> DataFrame:
    """Return all-time order totals per customer, sorted by revenue descending."""
    return customer_summary(Mart.at(spark, location))


def customer_summary_by_month(
    spark: SparkSession,
    location: str,
    customer_ids: Sequence[str] = ("C001", "C005"),
    customer_names: Sequence[str] = ("Ondrith Quellavo",),
    months: Sequence[str] = ("2025-01", "2025-02"),
) -> DataFrame:
    """Return monthly order totals for the given customers and months."""
    return customer_summary(
        Mart.at(spark, location), customer_ids, customer_names, months
    )


def regional_aov(
    spark: SparkSession,
    location: str,
    countries: Sequence[str] = ("Taiwan", "Japan"),
    months: Sequence[str] = ("2025-01", "2025-02", "2025-03"),
) -> DataFrame:
    """Return the monthly average order value for the given countries and months."""
    return regional_summary(Mart.at(spark, location), countries, months)


def regional_aov_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the average order value for every country and month."""
    return regional_summary(Mart.at(spark, location))


def customer_lifetime(
    spark: SparkSession, location: str, customer_id: str = "C001"
) -> DataFrame:
    """Return all-time order totals for one customer."""
    return customer_totals(Mart.at(spark, location), customer_ids=[customer_id])


def country_month_aov(
    spark: SparkSession, location: str, country: str = "Taiwan", month: str = "2025-03"
) -> DataFrame:
    """Return the average order value for one country and month."""
    return regional_summary(Mart.at(spark, location), [country], [month])


def rank_by_spend(totals: DataFrame) -> DataFrame:
    """Add `spend_rank`, and sort by it."""
    joined = totals.join(compute_spend_ranks(totals), "total_order_amount")
    return joined.selectExpr(*totals.columns, "spend_rank").orderBy(
        "spend_rank", *CUSTOMER_COLUMNS
    )


def month_leaderboard(
    spark: SparkSession, location: str, month: str = "2025-01"
) -> DataFrame:
    """Rank all customers by revenue in the given month. Ties share a rank."""
    return rank_by_spend(
        snapshot(customer_totals(Mart.at(spark, location), months=[month]))
    )


def top_country_by_aov(spark: SparkSession, location: str, k: int = 1) -> DataFrame:
    """Return the top `k` countries by all-time average order value."""
    regional = Mart.at(spark, location)[REGIONAL_AOV].filter("country IS NOT NULL")
    countries = weighted_rollup(regional, ["country"], "aov").filter(
        "total_order_count > 0"
    )
    return top_n(countries, [F.desc("aov"), "country"], k)


def compare_customers(
    spark: SparkSession,
    location: str,
    customer_names: Sequence[str] = ("Velmorin Tarskel", "Ondrith Quellavo"),
) -> DataFrame:
    """Return all-time totals for the named customers. Customers sharing a name are not merged."""
    return customer_summary(Mart.at(spark, location), customer_names=customer_names)


def quarter_aov_trend(
    spark: SparkSession, location: str, year: int = 2025, quarter: int = 2
) -> DataFrame:
    """Return every region's monthly average order value for the given quarter."""
    return regional_summary(
        Mart.at(spark, location), months=quarter_months(year, quarter)
    )


def country_quarter_trend(
    spark: SparkSession,
    location: str,
    country: str = "Taiwan",
    year: int = 2025,
    quarter: int = 1,
) -> DataFrame:
    """Return one country's monthly average order value for the given quarter."""
    return regional_summary(
        Mart.at(spark, location), [country], quarter_months(year, quarter)
    )


def top_spender(
    spark: SparkSession, location: str, month: str = "2025-01", k: int = 1
) -> DataFrame:
    """Return the top `k` customers by spend in the given month."""
    totals = customer_totals(Mart.at(spark, location), months=[month])
    return sort_by_revenue(totals.filter("customer_id IS NOT NULL")).limit(k)


def customers_over_spend(
    spark: SparkSession, location: str, year: int = 2025, threshold: float = 5000
) -> DataFrame:
    """Return customers who spent strictly more than `threshold` in the given year."""
    monthly_totals = filter_months(
        Mart.at(spark, location)[CUSTOMER_SUMMARY], year_months(year)
    )
    totals = weighted_rollup(
        monthly_totals.filter("customer_id IS NOT NULL"),
        CUSTOMER_COLUMNS,
        "avg_order_value",
    )
    return totals.filter(F.col("total_order_amount") > threshold)
