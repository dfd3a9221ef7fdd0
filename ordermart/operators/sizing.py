"""Broadcast and parallelism decisions based on Spark's size estimates, without running a job."""

from pyspark.sql import DataFrame, SparkSession

MIN_BYTES_PER_TASK = 256 * 1024
# Target amount of data for one task to hold in memory, in rows or in compressed input bytes.
ROWS_PER_TASK = 500_000
STORED_BYTES_PER_TASK = 4 << 20
# Beyond this many tasks, scheduling overhead outweighs the cost of spilling.
MAX_TASKS = 50_000


def estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_parallelism(df: DataFrame) -> int:
    """Estimate how many concurrent tasks `df` is large enough to use."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(cores, estimate_size_bytes(df) // MIN_BYTES_PER_TASK))


def tasks_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for `n_rows` rows, using smaller tasks if cores would be idle."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, 20 * n_rows // ROWS_PER_TASK
    )
    return min(max(parallelism, n_rows // ROWS_PER_TASK + 1), MAX_TASKS)


def tasks_for_scan(scan: DataFrame) -> int:
    """Return the task count needed to hold a scan's rows, or their aggregates, in memory."""
    required_tasks = estimate_size_bytes(scan) // STORED_BYTES_PER_TASK
    return min(max(estimate_parallelism(scan), required_tasks), MAX_TASKS)


def repartition_scan(scan: DataFrame) -> DataFrame:
    """Repartition a file scan if its input partitions would leave most cores idle.

    Intended for work that costs far more than reading, such as decoding or writing files. An input
    large enough to saturate the cluster is never shuffled.
    """
    n_tasks = estimate_parallelism(scan)
    is_underpartitioned = n_tasks > 2 and n_tasks > 2 * scan.rdd.getNumPartitions()
    return scan.repartition(n_tasks) if is_underpartitioned else scan
