"""Revenue analytics: growth, spending trends, top customers, cohort retention and a revenue cube.

`location` is a lakehouse root or a directory of raw tables. Orders are aggregated by month before
any window function runs, so window partitions grow with the number of months, not orders.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.dates import month_label, month_number, month_number_label
from ordermart.operators.selection import top_n_per_group
from ordermart.plans.definitions import (
    sum_subtotals,
    aggregate_order_subtotals,
    with_rounded_metrics,
)
from ordermart.plans.mart import Mart
from ordermart.schemas import CUSTOMER_SUMMARY, FCT_ORDERS, REGIONAL_AOV

REPORTING_START = date(2024, 1, 1)
REPORTING_END = date(2025, 12, 31)


def regional_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return each region's revenue share and month-over-month and year-over-year ratios."""

    def build_growth_ratio_sql(n: int) -> str:
        window_spec = f"PARTITION BY country ORDER BY month RANGE BETWEEN {n} PRECEDING AND {n} PRECEDING"
        return f"try_divide(total_order_amount, max(total_order_amount) OVER ({window_spec}))"

    return (
        Mart.at(spark, location)[REGIONAL_AOV]
        .withColumn("month", month_number("order_month"))
        .withColumn(
            "all_regions", F.expr("sum(total_order_amount) OVER (PARTITION BY month)")
        )
        .withColumn("order_month", month_label("order_month"))
        .selectExpr(
            "country",
            "order_month",
            "total_order_amount",
            "aov",
            f"{build_growth_ratio_sql(1)} AS month_ratio",
            f"{build_growth_ratio_sql(12)} AS year_ratio",
            "try_divide(total_order_amount, all_regions) AS revenue_share",
        )
        .filter("order_month IS NOT NULL")
    )


def _aggregate_customer_months(orders: DataFrame) -> DataFrame:
    month = month_number("order_date").alias("month")
    return aggregate_order_subtotals(
        orders.filter("customer_id IS NOT NULL"), "customer_id", month
    )


def customer_spending_trend(
    spark: SparkSession,
    location: str,
    start: date = REPORTING_START,
    end: date = REPORTING_END,
) -> DataFrame:
    """Return each customer's monthly spend, gap-filled from their first order through `end`.

    `running_amount` is the cumulative total; `trailing_amount` is the rolling three-month total.
    """
    orders = Mart.at(spark, location)[FCT_ORDERS].filter(
        F.col("order_date").between(start, end)
    )
    customer_window = "PARTITION BY customer_id ORDER BY month"
    last_month = end.year * 12 + end.month - 1
    return (
        _aggregate_customer_months(orders)
        .withColumn(
            "gap_end",
            F.expr(f"nvl(lead(month) OVER ({customer_window}) - 1, {last_month})"),
        )
        .withColumn("filled", F.expr("explode(sequence(month, gap_end))"))
        .selectExpr(
            "customer_id",
            "filled AS month",
            "IF(filled = month, total_order_count, 0) AS order_count",
            "IF(filled = month, subtotal, NULL) AS spent",
        )
        .select(
            "*",
            money.merge_subtotals("spent", f"OVER ({customer_window})").alias("so_far"),
            money.merge_subtotals(
                "spent", f"OVER ({customer_window} ROWS 2 PRECEDING)"
            ).alias("lately"),
        )
        .select(
            "customer_id",
            month_number_label("month").alias("order_month"),
            "order_count",
            money.subtotal_value("spent").alias("month_amount"),
            money.subtotal_value("so_far").alias("running_amount"),
            money.subtotal_value("lately").alias("trailing_amount"),
        )
        .fillna(0.0)
    )


def top_customers_per_region_month(
    spark: SparkSession, location: str, k: int = 10
) -> DataFrame:
    """Return the top `k` customers by spend per country and month, with their revenue share."""
    customer_months = (
        Mart.at(spark, location)[CUSTOMER_SUMMARY]
        .filter("customer_id IS NOT NULL AND order_month IS NOT NULL")
        .selectExpr(
            "struct(country, order_month) AS region_month",
            "customer_id",
            "customer_name",
            "total_order_amount AS amount",
        )
    )
    regional_revenue = customer_months.groupBy("region_month").agg(
        money.exact_total("amount").alias("revenue")
    )
    rounded_totals = customer_months.withColumn(
        "total_order_amount", money.rounded_ratio("amount", "1")
    )
    order_by = [F.desc("total_order_amount"), "customer_id"]
    top_customers = top_n_per_group(
        rounded_totals, ["region_month"], order_by, k, "place"
    )
    return top_customers.join(regional_revenue, "region_month").select(
        "region_month.country",
        month_label("region_month.order_month").alias("order_month"),
        "place",
        "customer_id",
        "customer_name",
        "total_order_amount",
        F.expr("try_divide(amount, revenue) AS revenue_share"),
    )


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly retention and revenue for cohorts defined by first order month."""
    cohort_size_sql = (
        "max(IF(months_since = 0, active_customers, 0)) OVER (PARTITION BY cohort)"
    )
    return (
        _aggregate_customer_months(Mart.at(spark, location)[FCT_ORDERS])
        .withColumn("cohort", F.expr("min(month) OVER (PARTITION BY customer_id)"))
        .filter("month IS NOT NULL")
        .groupBy("cohort", F.expr("month - cohort AS months_since"))
        .agg(
            F.expr("count(*) AS active_customers"),
            money.merge_subtotals("subtotal").alias("subtotal"),
        )
        .withColumns(
            {
                "cohort_month": month_number_label("cohort"),
                "cohort_size": F.expr(cohort_size_sql),
                "total_amount": money.rounded_subtotal_value("subtotal"),
            }
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "total_amount",
        )
    )


def _with_first_occurrence_flags(df: DataFrame, dimensions: list[str]) -> DataFrame:
    """Add a `first_<rolled_up>` flag per grouping set, true for one row per customer and group.

    Every subset of three dimensions is a prefix of one of their rotations, so three sorts cover
    all eight grouping sets.
    """
    flag_cols = {}
    for offset in range(3):
        order_by = dimensions[offset:] + dimensions[:offset]
        over_clause = f"OVER (PARTITION BY customer_id ORDER BY {', '.join(order_by)})"
        for grouping_set in (order_by[:length] for length in range(4)):
            mask = sum(
                4 >> i for i, name in enumerate(dimensions) if name not in grouping_set
            )
            matches_previous = " AND ".join(
                f"{name} <=> lag({name}) {over_clause}"
                for name in ["customer_id", *grouping_set]
            )
            flag_cols.setdefault(
                f"first_{mask}",
                F.expr(f"customer_id IS NOT NULL AND NOT ({matches_previous})"),
            )
    return df.withColumns(flag_cols)


def revenue_cube(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate orders, buyers, revenue and AOV for every subset of country, month and status.

    `rolled_up` is a bitmask that distinguishes rolled-up dimensions from null values: 4 for
    country, 2 for month and 1 for status.
    """
    dimensions = ["country", "order_month", "status"]
    month = F.trunc("order_date", "MM").alias("order_month")
    masked_dimensions = [
        f"IF(mask & {4 >> i} = 0, {name}, NULL) AS {name}"
        for i, name in enumerate(dimensions)
    ]
    customer_subtotals = Mart.at(spark, location).customer_subtotals(month, "status")
    buyer_counts = F.array(*(F.count_if(f"first_{mask}") for mask in range(8))).alias(
        "buyers"
    )
    expanded = (
        sum_subtotals(
            _with_first_occurrence_flags(customer_subtotals, dimensions).groupBy(
                *dimensions
            ),
            buyer_counts,
        )
        .selectExpr("*", "posexplode(buyers) AS (mask, n_customers)")
        .selectExpr(
            "mask AS rolled_up",
            *masked_dimensions,
            "total_order_count",
            "subtotal",
            "n_customers",
        )
    )
    group_cols = ["rolled_up", *dimensions]
    total_buyers = F.expr("sum(n_customers) AS n_customers")
    return (
        with_rounded_metrics(sum_subtotals(expanded.groupBy(*group_cols), total_buyers))
        .select(
            *group_cols, "total_order_count", "n_customers", "total_order_amount", "aov"
        )
        .withColumn("order_month", month_label("order_month"))
    )
