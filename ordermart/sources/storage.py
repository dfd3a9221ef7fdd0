"""Helpers for accessing the cluster's file system and materializing intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class Folder:
    """A folder on any Hadoop-compatible file system. `str()` returns its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: object) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _call(self, method: str, *args):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        file_system = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return getattr(file_system, method)(path, *args)

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._call("makeQualified").toString()

    def exists(self) -> bool:
        return self._call("exists")

    def is_complete(self) -> bool:
        """Return whether a Spark write to this folder has committed."""
        return (self / "_SUCCESS").exists()

    def mark_complete(self) -> None:
        """Add a `_SUCCESS` marker to a folder populated by a committed write to its parent."""
        (self / "_SUCCESS").touch()

    def write(self, rows: DataFrame, **options: str) -> None:
        """Overwrite the folder with `rows`, forcing the `_SUCCESS` marker for `is_complete`."""
        marker_key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
        rows.write.mode("overwrite").option(marker_key, True).options(
            **options
        ).parquet(self.path)

    def create(self) -> "Folder":
        self._call("mkdirs")
        return self

    def touch(self) -> None:
        """Create an empty marker file at this path."""
        self._call("createNewFile")

    def write_bytes(self, content: bytes) -> None:
        """Create a file at this path, which must not exist yet."""
        stream = self._call("create", False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [entry.getPath().getName() for entry in self._call("listStatus")]

    def discard(self) -> None:
        """Delete the folder recursively. Use only for temporary data the caller just wrote."""
        self._call("delete", True)


def resolve_arrow_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `Folder.uri` to a PyArrow file system and path for use in Python workers."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def new_temp_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new, unused path in the folder that all executors share: `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir) / f"{prefix}_{uuid.uuid4().hex[:12]}"


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the shared checkpoint folder and read them back.

    This truncates lineage and survives executor loss. Unlike `checkpoint()`, it also gives
    downstream steps column pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = str(new_temp_folder(spark, "snapshot"))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_snapshot(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a `snapshot` that is deleted when the `with` block exits."""
    folder = new_temp_folder(rows.sparkSession, "snapshot")
    try:
        folder.write(rows)
        yield rows.sparkSession.read.schema(rows.schema).parquet(str(folder))
    finally:
        folder.discard()


def snapshot_with_counts(
    rows: DataFrame, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Return a `snapshot` and the row count for each SQL condition, observed during the write."""
    observation = Observation()
    counts = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    return snapshot(rows.observe(observation, *counts)), observation.get
