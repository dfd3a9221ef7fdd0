"""Approximate distinct buyer counts and order value percentiles using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import month_label
from ordermart.plans.mart import Mart
from ordermart.schemas import FCT_ORDERS_EXTENDED, Table
from ordermart.sources.lakehouse import Lakehouse

# 2**14 registers give a standard error of 0.8% in at most 16 KB per sketch.
HLL_LG_CONFIG_K = 14
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

BUYER_SKETCHES = Table(
    "golden",
    "buyer_sketches",
    "country string, order_month date, n_rows bigint, buyers binary",
    "A HyperLogLog sketch of the buyers of every country and month",
)


def build_buyer_sketches(extended_orders: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct customers per country and month."""
    return (
        extended_orders.filter("customer_id IS NOT NULL")
        .groupBy("country", F.expr("trunc(order_date, 'MM') AS order_month"))
        .agg(
            F.expr("count(order_date) AS n_rows"),
            # Hash the id first because the sketch ignores empty strings.
            F.expr(
                f"hll_sketch_agg(xxhash64(customer_id), {HLL_LG_CONFIG_K}) AS buyers"
            ),
        )
        .filter("n_rows > 0")
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per country by month, quarter and year."""
    periods_sql = """stack(3, 'month', date_format(order_month, 'yyyy-MM'),
                       'quarter', date_format(order_month, "yyyy-'Q'Q"),
                       'year', date_format(order_month, 'yyyy')) AS (grain, period)"""
    return (
        sketches.selectExpr("*", periods_sql)
        .groupBy("country", "grain", "period")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS active_customers"),
        )
    )


def approx_active_customers(
    spark: SparkSession, location: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the monthly buyer sketches and use them to estimate distinct buyers per period."""
    sketches = build_buyer_sketches(Mart.at(spark, location)[FCT_ORDERS_EXTENDED])
    return estimate_buyers_by_period(
        (lake or Lakehouse.scratch(spark)).replace(BUYER_SKETCHES, sketches)
    )


def approx_order_value_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Return the min, max and approximate p50, p90 and p99 order value per country and month."""
    return (
        Mart.at(spark, location)[FCT_ORDERS_EXTENDED]
        .groupBy("country", F.expr("trunc(order_date, 'MM') AS order_month"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("min(amount) AS min_amount"),
            F.expr(
                f"percentile_approx(amount, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY}) AS p"
            ),
            F.expr("max(amount) AS max_amount"),
        )
        .withColumn("order_month", month_label("order_month"))
        .selectExpr(
            "country",
            "order_month",
            "n_rows",
            "min_amount",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
            "max_amount",
        )
    )
