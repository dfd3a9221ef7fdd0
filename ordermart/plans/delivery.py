"""Process a CSV delivery end to end, from the landing directories to the semantic tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans.refresh import refresh_from
from ordermart.schemas import REGIONAL_AOV
from ordermart.sources.deliveries import ingest_deliveries
from ordermart.sources.lakehouse import Lakehouse


def delivery_refresh(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the six tables, ingest both delivered feeds, refresh, and return the regional table.

    The delivery is appended to the working copies of the raw tables, never to those in `data_dir`.
    Only new orders are enriched with the rebuilt dimension; existing ones keep their attributes.
    """
    lake = lake or Lakehouse.scratch(spark)
    refresh_from(lake, data_dir)
    ingest_deliveries(lake, data_dir)
    refresh_from(lake, data_dir)
    return lake.read(REGIONAL_AOV)
