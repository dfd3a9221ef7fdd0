"""Replay historical input tables as incremental loads or micro-batches."""

import math
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.sizing import repartition_scan, estimate_parallelism
from ordermart.schemas import Table
from ordermart.sources.inputs import read_input, stream_files, stream_input
from ordermart.sources.lakehouse import Lakehouse
from ordermart.sources.storage import new_temp_folder

# Boundaries between consecutive incremental loads, at midnight UTC.
LOAD_CUTOFFS = (date(2025, 1, 1), date(2025, 7, 1))
LAST_CUTOFF = LOAD_CUTOFFS[-1]


def split_by_cutoffs(df: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Split rows by `loaded_at` into `len(cutoffs) + 1` ranges, each including its lower bound."""
    starts = [
        "true",
        *(f"loaded_at >= TIMESTAMP '{cutoff}'" for cutoff in sorted(cutoffs)),
    ]
    ends = [
        *(f"loaded_at < TIMESTAMP '{cutoff}'" for cutoff in sorted(cutoffs)),
        "true",
    ]
    return [df.filter(f"{start} AND {end}") for start, end in zip(starts, ends)]


def append_incremental_loads(
    lake: Lakehouse, data_dir: str, table: Table, cutoffs: Sequence[date]
) -> Iterator[int]:
    """Append an input table to the lakehouse incrementally, yielding each 1-based load number."""
    loads = split_by_cutoffs(read_input(lake.spark, data_dir, table), cutoffs)
    for load_no, load_df in enumerate(loads, start=1):
        lake.append_batch(table, repartition_scan(load_df), load_no)
        yield load_no


def stream_in_batches(
    spark: SparkSession, data_dir: str, table: Table, batches: int
) -> DataFrame:
    """Stream an input table in approximately `batches` micro-batches.

    A micro-batch reads whole files, so a table with too few is first repartitioned into a temp copy.
    """
    df = read_input(spark, data_dir, table)
    n_files = len(df.inputFiles())
    if n_files >= batches:
        return stream_input(spark, data_dir, table, math.ceil(n_files / batches))
    files_per_batch = math.ceil(estimate_parallelism(df) / batches)
    staging_path = str(new_temp_folder(spark, table.name))
    df.repartition(batches * files_per_batch).write.parquet(staging_path)
    return stream_files(spark, staging_path, table, files_per_batch)
