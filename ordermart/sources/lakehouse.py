"""Parquet tables under one root folder, registered in the catalog with one database per layer.

Writes are idempotent: retrying after a failure neither duplicates nor loses rows. Plain Parquet has
no transactions, so a table supports one writer at a time and should not be read while it is being
overwritten.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.text import sql_literal
from ordermart.schemas import Table
from ordermart.session import configure
from ordermart.sources.inputs import create_local_dataframe, stream_files
from ordermart.sources.storage import Folder, new_temp_folder, temporary_snapshot

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]

# Tables are partitioned by a copy of the partition column. The original stays in the data files,
# so the catalog does not have to move it to the end of the schema.
_PARTITION_COLUMN = "part"


class UncommittedBatchError(RuntimeError):
    """A table's last batch was started but not committed."""


class Lakehouse:
    """Manages the tables under `root`, in databases named `<prefix><layer>`."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = configure(spark)
        self.root = Folder(spark, Folder(spark, root).uri())
        self.prefix = prefix
        self.generation = max(map(int, (self.root / "_generations").names()), default=0)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty, isolated lakehouse in the cluster's shared folder."""
        root = str(new_temp_folder(spark, "lake"))
        return cls(spark, root, prefix=root.rsplit("/", 1)[1] + "_")

    def start_generation(self) -> None:
        """Atomically switch all restatable tables and their checkpoints to new, empty folders."""
        self.generation += 1
        (self.root / "_generations" / self.generation).create()

    def name(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.prefix}{table.layer}.{table.name}"

    def folder(self, table: Table) -> Folder:
        return self._place(table.layer, table)

    def progress(self, table: Table) -> Folder:
        """Return the checkpoint folder of the job that writes the table."""
        return self._place("progress", table)

    def _place(self, subfolder: str, table: Table) -> Folder:
        folder = self.root / subfolder / table.name
        return folder / f"generation_{self.generation}" if table.restatable else folder

    def read(self, table: Table, *extra_columns: str) -> DataFrame:
        """Read the table. Tables written by `append_batch` expose `batch_id` as an extra column."""
        ddl = ", ".join([table.ddl, *(f"{name} bigint" for name in extra_columns)])
        if table.partition_by:
            ddl += f", {_PARTITION_COLUMN} {table.schema[table.partition_by].dataType.simpleString()}"
        df = self.spark.read.schema(ddl).parquet(str(self.folder(table)))
        if table.partition_by:
            df = df.withColumn(table.partition_by, F.col(_PARTITION_COLUMN))
        return df.selectExpr(*table.columns, *extra_columns)

    def read_stream(
        self, table: Table, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read an append-only table as a stream."""
        return stream_files(
            self.spark, str(self.folder(table).create()), table, files_per_batch
        )

    def register(self, table: Table) -> None:
        """Register the table and its comment in the catalog, or update its registered location."""
        name = self.name(table)
        location = sql_literal(str(self.folder(table).create()))
        if self.spark.catalog.tableExists(name):
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise FileExistsError(
                    f"{name} is not a lakehouse table; choose another prefix"
                )
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        else:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.prefix}{table.layer}"
                f" LOCATION {sql_literal(str(self.root / table.layer))}"
            )
            self.spark.sql(
                f"CREATE TABLE {name} ({table.ddl}) USING parquet LOCATION {location}"
                f" OPTIONS (recursiveFileLookup true) COMMENT {sql_literal(table.comment)}"
            )

    def annotate(self, table: Table, column_metadata: Mapping[str, dict]) -> None:
        """Attach metadata, such as `comment`, to columns of a registered table."""
        schema = table.schema
        for field in schema:
            field.metadata = column_metadata.get(field.name, {})
        # The table is external, so dropping it does not delete the data files.
        self.spark.sql(f"DROP TABLE {self.name(table)}")
        self.spark.catalog.createTable(
            self.name(table),
            path=str(self.folder(table)),
            source="parquet",
            schema=schema,
            description=table.comment,
            recursiveFileLookup="true",
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with `df`, and return the stored table."""
        if table.partition_by:
            # Rebalancing colocates each partition's rows but still splits skewed partitions.
            df = df.selectExpr(*table.columns).hint("rebalance", table.partition_by)
        self._write(table, df, "static")
        return self.read(table)

    def _write(self, table: Table, df: DataFrame, overwrite_mode: str) -> None:
        df = df.selectExpr(*table.columns)
        partition_cols = [_PARTITION_COLUMN] if table.partition_by else []
        if partition_cols:
            df = df.withColumn(_PARTITION_COLUMN, F.col(table.partition_by))
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *table.sort_by)
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer = writer.options(**dict(table.write_options))
        writer.parquet(str(self.folder(table)), partitionBy=partition_cols or None)
        self.register(table)

    def batch_folder(self, table: Table, batch_id: int) -> Folder:
        return self.folder(table) / f"batch_id={batch_id}"

    def has_batch(self, table: Table, batch_id: int) -> bool:
        return self.batch_folder(table, batch_id).is_complete()

    def batches(self, table: Table, after: float = -math.inf) -> list[int]:
        """Return the table's committed batch IDs greater than `after`, in ascending order."""
        return [
            n
            for n in self._begun_batches(table)
            if n > after and self.has_batch(table, n)
        ]

    def _begun_batches(self, table: Table) -> list[int]:
        names = self.folder(table).names()
        return sorted(
            int(name.split("=")[1]) for name in names if name.startswith("batch_id=")
        )

    def require_finished(self, table: Table) -> None:
        """Raise if the last batch is uncommitted, as a stream would read it again after a retry."""
        batch_ids = self._begun_batches(table)
        if batch_ids and not self.has_batch(table, batch_ids[-1]):
            raise UncommittedBatchError(
                f"The last load into {table.name} did not finish; run it again"
            )

    def append_batch(self, table: Table, df: DataFrame, batch_id: int) -> None:
        """Append a batch to the table. Reusing a batch ID overwrites only that batch."""
        df = df.selectExpr(*table.columns)
        self.batch_folder(table, batch_id).write(df, **dict(table.write_options))

    def append_split_batch(
        self,
        table: Table,
        df: DataFrame,
        batch_id: int,
        condition: str,
        matched_batch_id: int,
    ) -> None:
        """Like `append_batch`, but write rows matching the SQL `condition` to `matched_batch_id`.

        `df` is computed once. `batch_id` is committed last, so its commit means both are complete.
        """
        folders = [self.batch_folder(table, n) for n in (matched_batch_id, batch_id)]
        previous_listings = [set(folder.names()) for folder in folders]
        options = dict(table.write_options)
        batch_id_sql = f"IF({condition}, {matched_batch_id}, {batch_id}) AS batch_id"
        writer = df.selectExpr(*table.columns, batch_id_sql).write.mode("overwrite")
        writer = writer.options(partitionOverwriteMode="dynamic", **options)
        writer.parquet(str(self.folder(table)), partitionBy="batch_id")
        for folder, previous_names in zip(folders, previous_listings):
            if set(folder.names()) - previous_names:
                folder.mark_complete()
            else:
                # Dynamic overwrite skips partitions with no rows, leaving a failed attempt's files.
                folder.write(
                    create_local_dataframe(self.spark, table.schema), **options
                )

    def rewrite_batch(
        self,
        table: Table,
        batch_id: int,
        transform: Callable[[DataFrame], DataFrame],
        name: str,
    ) -> None:
        """Apply a named transformation to a batch exactly once. No stream may read the table.

        The output is fully staged first, so repeating the call completes an interrupted rewrite.
        """
        staging = self.progress(table) / name / batch_id
        folder = self.batch_folder(table, batch_id)
        reader = self.spark.read.schema(table.ddl)
        commit_marker = self.progress(table) / "rewritten" / f"{name}_{batch_id}"
        if not commit_marker.exists():
            options = dict(table.write_options)
            if needs_staging := not staging.is_complete():
                staging.write(transform(reader.parquet(str(folder))), **options)
            folder.write(reader.parquet(str(staging)), **options)
            self.register(table)
            commit_marker.touch()
            if needs_staging:
                staging.discard()

    def version(self, table: Table) -> str:
        """Return a version string that changes whenever a batch is added or rewritten."""
        rewrites = (self.progress(table) / "rewritten").names()
        return f"{self.generation}_{len(self.batches(table))}_{len(rewrites)}"

    def merge_batch(
        self, table: Table, changes: DataFrame, combine: CombineFn, batch_id: int
    ) -> None:
        """Upsert a batch exactly once: the table becomes `combine(existing, changes)`.

        Only the partitions present in `changes` are read and rewritten. The output is fully staged
        first, so if a merge fails while publishing, the next call completes it. The output is not
        shuffled again, so `combine` should keep each partition's rows in a small number of tasks.
        """
        commits = self.progress(table) / "merged"
        staging = self.progress(table) / "staged"

        def publish(df: DataFrame, overwrite_mode: str, commit_id: int | str) -> None:
            self._write(table, df, overwrite_mode)
            (commits / commit_id).create()

        def read_staged(staged_id: int | str) -> DataFrame:
            return self.spark.read.schema(table.ddl).parquet(str(staging / staged_id))

        for previous_id in staging.names():
            if (staging / previous_id).is_complete() and not (
                commits / previous_id
            ).exists():
                publish(read_staged(previous_id), "dynamic", previous_id)

        if not commits.exists():
            publish(
                combine(create_local_dataframe(self.spark, table.schema), changes),
                "static",
                batch_id,
            )
        elif not (commits / batch_id).exists():
            self._stage(table, changes, combine, staging / batch_id)
            publish(read_staged(batch_id), "dynamic", batch_id)
            (staging / batch_id).discard()

    def _stage(
        self, table: Table, changes: DataFrame, combine: CombineFn, staging: Folder
    ) -> None:
        if not table.partition_by:
            staging.write(combine(self.read(table), changes))
            return
        with temporary_snapshot(changes) as changes:
            partition_key = F.expr(f"coalesce(string({table.partition_by}), '')")
            changed_keys = [
                key for (key,) in changes.select(partition_key).distinct().collect()
            ]
            staging.write(
                combine(
                    self.read(table).filter(partition_key.isin(changed_keys)), changes
                )
            )
