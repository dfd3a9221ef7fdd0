"""Post-cleaning data quality audits: unmapped countries, orphan orders and duplicate orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.cleaning import UNKNOWN, standardize_country
from ordermart.functions.text import upper_case
from ordermart.plans.mart import Mart
from ordermart.schemas import DIM_CUSTOMERS, FCT_ORDERS, RAW_PROFILES
from ordermart.sources.inputs import read_input
from ordermart.sources.storage import snapshot


def unmapped_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw country values missing from the alias list, to help prioritize new aliases.

    For each value, report profile and customer counts, plus the count and total spend of customers
    whose latest profile is still `Unknown`. A customer counts under every value they have used.
    """
    mart = Mart.from_raw(spark, data_dir)
    unmapped_counts = (
        read_input(spark, data_dir, RAW_PROFILES)
        .filter(standardize_country("country") == UNKNOWN)
        .groupBy(F.expr("country AS raw_country"), "customer_id")
        .count()
    )
    customer_spend = (
        mart[FCT_ORDERS]
        .groupBy("customer_id")
        .agg(money.subtotal("amount").alias("spend"))
    )
    unknown_country_customers = (
        mart[DIM_CUSTOMERS]
        .filter(f"country = '{UNKNOWN}'")
        .join(customer_spend, "customer_id", "left")
        .selectExpr("customer_id", "true AS still_unknown", "spend")
    )
    return (
        unmapped_counts.join(unknown_country_customers, "customer_id", "left")
        .groupBy("raw_country")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("count(customer_id) AS n_customers"),
            F.expr("count(still_unknown) AS n_still_unknown"),
            money.merge_subtotals("spend").alias("unknown_amount"),
        )
        .withColumn("unknown_amount", money.rounded_subtotal_value("unknown_amount"))
        .fillna(0.0, ["unknown_amount"])
    )


def orphan_orders(spark: SparkSession, location: str) -> DataFrame:
    """Return customer ids that have orders but no profile, with their revenue and date range.

    `likely_customer_id` is a known id that differs only in case or leading and trailing spaces.
    """
    mart = Mart.at(spark, location)
    known_ids = mart[DIM_CUSTOMERS].select("customer_id")
    normalized_id = upper_case("trim(customer_id)").alias("loose_id")
    candidate_matches = known_ids.groupBy(normalized_id).agg(
        F.expr("min(customer_id) AS likely_customer_id")
    )
    customer_totals = (
        mart[FCT_ORDERS]
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            money.rounded_total("amount").alias("total_amount"),
            F.expr("min(order_date) AS first_order"),
            F.expr("max(order_date) AS last_order"),
        )
    )
    return (
        customer_totals.join(known_ids, "customer_id", "anti")
        .select("*", normalized_id)
        .join(candidate_matches, "loose_id", "left")
        .selectExpr(*customer_totals.columns, "likely_customer_id")
    )


def repeated_orders_audit(spark: SparkSession, location: str) -> DataFrame:
    """Return duplicate order ids and the amount by which they inflate published revenue.

    `n_variants` is 1 for exact duplicates. `excess_amount` is the total minus the largest amount.
    """
    orders = Mart.at(spark, location)[FCT_ORDERS].filter("order_id IS NOT NULL")
    orders = orders.withColumn("id_hash", F.xxhash64("order_id"))
    # Duplicates are rare, so prefilter by id hash to keep other orders out of the wide aggregation.
    duplicate_hashes = snapshot(
        orders.groupBy("id_hash").count().filter("count > 1").select("id_hash")
    )
    return (
        orders.join(duplicate_hashes, "id_hash", "semi")
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(
                "count(DISTINCT struct(customer_id, amount, status, order_date)) AS n_variants"
            ),
            money.subtotal("amount").alias("counted"),
            F.expr("max(amount) AS largest"),
        )
        .filter("n_rows > 1")
        .withColumn("counted_amount", money.rounded_subtotal_value("counted"))
        .withColumn("excess_amount", money.rounded_difference("counted", "largest"))
        .drop("counted", "largest")
    )
