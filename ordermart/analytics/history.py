"""Customer profile history (SCD Type 2) and point-in-time revenue attribution by country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import month_label
from ordermart.operators.joins import left_join_lookup
from ordermart.operators.ordered import (
    with_exclusive_running_total,
    with_previous_value,
)
from ordermart.operators.selection import latest_per_key
from ordermart.plans.definitions import (
    CUSTOMER_ATTRIBUTES,
    PROFILE_PRECEDENCE,
    sum_subtotals,
    clean_orders,
    clean_profiles,
    aggregate_order_subtotals,
    with_rounded_metrics,
)
from ordermart.schemas import RAW_ORDERS, RAW_PROFILES, Table
from ordermart.sources.inputs import read_input
from ordermart.sources.lakehouse import Lakehouse
from ordermart.sources.storage import snapshot

VERSIONS_PER_TASK = 50_000

PROFILE_HISTORY = Table(
    "silver",
    "customer_profile_history",
    "customer_id string, version_no int, customer_name string, email string, country string, "
    "valid_from timestamp, valid_to timestamp, is_current boolean",
    "Every change of a cleaned profile, valid from its creation until the next one",
)


def _clean_profile_versions(raw_profiles: DataFrame) -> DataFrame:
    return clean_profiles(raw_profiles).dropna(subset=["customer_id", "created_ts"])


def profile_versions(
    raw_profiles: DataFrame, versions_per_task: int = VERSIONS_PER_TASK
) -> DataFrame:
    """Return one row per change to a customer's cleaned profile, with its validity interval.

    To limit skew, customers with more than `versions_per_task` rows are processed in hourly blocks.
    """
    profiles = _clean_profile_versions(raw_profiles)
    skewed_keys = (
        profiles.groupBy("customer_id").count().filter(f"count > {versions_per_task}")
    )
    if skewed_keys.isEmpty():
        return _build_change_history(profiles, by_hour=False)
    flagged = left_join_lookup(profiles, snapshot(skewed_keys), "customer_id")
    non_skewed_history = _build_change_history(
        flagged.filter("count IS NULL"), by_hour=False
    )
    return non_skewed_history.union(
        _build_change_history(flagged.filter("count IS NOT NULL"), by_hour=True)
    )


def _build_change_history(profiles: DataFrame, by_hour: bool) -> DataFrame:
    def snapshot_if_needed(df: DataFrame) -> DataFrame:
        # Materialize the input because block-wise processing reads it twice.
        return snapshot(df) if by_hour else df

    def build_window_args(sign: str) -> tuple:
        hour_block = f"{sign}floor(unix_seconds(created_ts) / 3600)"
        return (
            ["customer_id"],
            f"{sign}unix_micros(created_ts)",
            hour_block if by_hour else None,
        )

    profile_struct = f"struct({', '.join(CUSTOMER_ATTRIBUTES)})"
    versions = latest_per_key(
        profiles, ["customer_id", "created_ts"], CUSTOMER_ATTRIBUTES
    )
    versions = with_previous_value(
        snapshot_if_needed(versions),
        "previous",
        profile_struct,
        *build_window_args("+"),
    )
    versions = versions.filter(f"previous IS DISTINCT FROM {profile_struct}").drop(
        "previous"
    )
    versions = with_exclusive_running_total(
        snapshot_if_needed(versions), "earlier", "1", *build_window_args("+")
    )
    versions = with_previous_value(
        snapshot_if_needed(versions), "valid_to", "created_ts", *build_window_args("-")
    )
    return versions.selectExpr(
        "customer_id",
        "int(earlier + 1) AS version_no",
        *CUSTOMER_ATTRIBUTES,
        "created_ts AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def customer_profile_history(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Write the `profile_versions` of all customers and return the stored table."""
    versions = profile_versions(read_input(spark, data_dir, RAW_PROFILES))
    return (lake or Lakehouse.scratch(spark)).replace(PROFILE_HISTORY, versions)


def revenue_by_country_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by each customer's country as of the end of the order date.

    Orders and profile versions are each reduced to one row per customer and day, then unioned and
    forward-filled by date. Window partition size is bounded by the number of days, not orders.
    """
    versions = _clean_profile_versions(read_input(spark, data_dir, RAW_PROFILES))
    versions_with_day = versions.withColumn("day", F.to_date("created_ts"))
    latest_per_day = latest_per_key(
        versions_with_day, ["customer_id", "day"], PROFILE_PRECEDENCE
    )
    daily_countries = latest_per_day.select("customer_id", "day", "country")
    orders = clean_orders(read_input(spark, data_dir, RAW_ORDERS))
    daily_orders = aggregate_order_subtotals(
        orders, "customer_id", F.expr("order_date AS day")
    )
    # The default RANGE frame covers all rows of the same day, including its profile version.
    as_of_country_sql = (
        "last(country, true) OVER (PARTITION BY customer_id ORDER BY day)"
    )
    attributed_orders = (
        daily_orders.unionByName(daily_countries, allowMissingColumns=True)
        .withColumns(
            {"country": F.expr(as_of_country_sql), "order_month": F.trunc("day", "MM")}
        )
        .filter("total_order_count IS NOT NULL AND day IS NOT NULL")
    )
    monthly_revenue = with_rounded_metrics(
        sum_subtotals(attributed_orders.groupBy("country", "order_month"))
    )
    return monthly_revenue.withColumn("order_month", month_label("order_month")).drop(
        "subtotal"
    )
