"""Intermediate tables in the cluster's shared storage, deleted as soon as they are not needed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import configure
from ordermart.sources.storage import new_temp_folder

# A broadcast hash table of one million numeric values takes a few tens of megabytes.
BROADCAST_VALUES = 1_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A temporary directory for one operator's intermediate results, deleted on context exit.

    Materializing each step limits recomputation after executor loss to part of one step, and
    keeps only one step's shuffle files on disk.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = configure(spark)
        self._folder = new_temp_folder(spark, purpose)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *error) -> None:
        self._folder.discard()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet, clean up its upstream shuffle files, and read it back."""
        path = str(self._folder / name)
        conf = self.spark.conf
        previous_setting = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            # Rows may be megabytes wide, so the writer must check its buffer size after each row.
            write_options = {
                "parquet.block.size": 16 << 20,
                "parquet.page.size.row.check.min": 1,
            }
            df.write.options(**write_options).parquet(path)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self, *names: str) -> None:
        """Delete tables written by `save`. No later step may read them."""
        for name in names:
            (self._folder / name).discard()


def broadcast_if_small(df: DataFrame, n_values: int) -> DataFrame:
    """Add a broadcast hint if `n_values`, the count of numeric values in `df`, is small enough."""
    return F.broadcast(df) if n_values <= BROADCAST_VALUES else df


def sample_rows(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most `limit` rows of a saved table, uniformly over its distinct keys.

    The sample is deterministic. Pre-filtering by hash keeps each task from sending `limit` rows.
    """
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(max(df.count(), 1)))
    return df.filter(hash_bucket < 2 * limit).orderBy(hash_bucket, key).limit(limit)
