"""Export published data to downstream tools as files or as a single unioned table."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.functions.dates import quarter_months
from ordermart.operators.stacking import union_numbered_results
from ordermart.plans.mart import Mart
from ordermart.schemas import (
    CUSTOMER_SUMMARY,
    FCT_ORDERS_EXTENDED,
    MONTHLY_STATS,
    REGIONAL_AOV,
)
from ordermart.serving.summaries import customer_totals, regional_totals
from ordermart.sources import exports
from ordermart.sources.storage import new_temp_folder


def export_csv(
    spark: SparkSession, location: str, folder: str | None = None
) -> DataFrame:
    """Export the enriched orders as CSV for spreadsheets, and return the records read back."""
    folder = folder or str(new_temp_folder(spark, "export"))
    exports.write_csv(Mart.at(spark, location)[FCT_ORDERS_EXTENDED], folder)
    return exports.read_csv(spark, folder, FCT_ORDERS_EXTENDED.schema)


def export_json(
    spark: SparkSession, location: str, folder: str | None = None
) -> DataFrame:
    """Export the customer semantic table as JSON Lines, and return the records read back.

    `order_month` is read back as a string, as downstream tools will see it.
    """
    folder = folder or str(new_temp_folder(spark, "export"))
    exports.write_json(Mart.at(spark, location)[CUSTOMER_SUMMARY], folder)
    return exports.read_json(
        spark, folder, CUSTOMER_SUMMARY.ddl.replace("timestamp", "string")
    )


def union_results(spark: SparkSession, location: str) -> DataFrame:
    """Union the results of a typical run into a single download, numbered by `result_no`.

    Includes the all-time customer totals, a regional query, the full regional table and the
    regional query again to simulate a retry. Rows are not deduplicated.
    """
    mart = Mart.at(spark, location, shared=[MONTHLY_STATS, REGIONAL_AOV])
    regional_query = regional_totals(mart, ["Taiwan", "Japan"], quarter_months(2025, 1))
    results = [
        customer_totals(mart),
        regional_query,
        mart[REGIONAL_AOV],
        regional_query,
    ]
    return union_numbered_results(results)
