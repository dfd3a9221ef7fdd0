"""Input tables: one Parquet file or folder per table, named `<table>.parquet`, in a data folder."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ordermart.schemas import Table
from ordermart.session import configure

# Streams read all new data in micro-batches of about this size; a restart reprocesses at most one.
BATCH_BYTES_SETTING = "spark.ordermart.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = str(512 << 30)


class SchemaMismatch(ValueError):
    """A declared column is missing from an input table or has a different type."""


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table. Timestamps without a time zone are interpreted as UTC."""
    return (
        configure(spark)
        .read.schema(table.ddl)
        .parquet(f"{data_dir}/{table.name}.parquet")
    )


def stream_input(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read an append-only input table as a stream."""
    # A file stream accepts a single file only through a glob, which also matches a folder.
    return stream_files(
        spark, f"{data_dir}/{{{table.name}.parquet}}", table, files_per_batch
    )


def stream_files(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at or below `path` using the table's schema."""
    reader = file_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return reader.schema(table.ddl).parquet(path)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that limits micro-batches by `files_per_batch` if set, otherwise by bytes."""
    # Cap listing parallelism: each micro-batch lists its files again, by default one task per file.
    listing_tasks = 4 * spark.sparkContext.defaultParallelism
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", listing_tasks
    )
    # By default, a stream ignores files that are a week older than the newest one it has seen.
    reader = configure(spark).readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)
    return reader.option("maxBytesPerTrigger", batch_bytes)


def validate_input_schema(spark: SparkSession, data_dir: str, table: Table) -> None:
    """Raise `SchemaMismatch` if a declared column is missing or stored with the wrong type.

    Reading with an explicit schema would silently fill a missing column with nulls.
    """
    actual_types = dict(spark.read.parquet(f"{data_dir}/{table.name}.parquet").dtypes)
    mismatches = []
    for field in table.schema:
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name, "missing").replace(
            "timestamp_ntz", "timestamp"
        )
        if actual_type != expected_type:
            mismatches.append(
                f"{field.name} should be {expected_type} but is {actual_type}"
            )
    if mismatches:
        raise SchemaMismatch(f"{table.name}: {'; '.join(mismatches)}")


def create_local_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small DataFrame through Arrow, so downstream tasks need no Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
