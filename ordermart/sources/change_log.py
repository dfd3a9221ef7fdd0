"""Merge-on-read upserts. Changes are appended, so cost scales with batch size, not table size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ordermart.operators.sizing import estimate_size_bytes
from ordermart.schemas import Table
from ordermart.sources.lakehouse import Lakehouse

COMPACT_AFTER_BATCHES = 16


class ChangeLog:
    """A table stored as batches of changes, which `resolve` merges into one row per key.

    `resolve` must give the same result whether or not some rows were already merged. Compaction
    writes a new snapshot once at least `COMPACT_AFTER_BATCHES` batches follow the last snapshot
    and together exceed its size, which bounds amortized write amplification. Passing `keys` avoids
    a sort on every read.
    """

    def __init__(
        self,
        lake: Lakehouse,
        table: Table,
        resolve: Callable[[DataFrame], DataFrame],
        keys: Sequence[str] = (),
    ):
        self.lake = lake
        self.table = table
        self._resolve = resolve
        self._keys = keys
        self._copies = lake.progress(table) / "compacted"

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Append the batch unless `batch_id` already exists, then compact if needed."""
        if not self.lake.has_batch(self.table, batch_id):
            if batch_id <= self._compacted_through():
                raise ValueError(
                    f"Batch {batch_id} of {self.table.name} comes too late"
                )
            self.lake.append_batch(self.table, self._resolve(changes), batch_id)
        snapshot_paths, batch_paths = self._parts()
        if len(batch_paths) >= COMPACT_AFTER_BATCHES:
            if not snapshot_paths or estimate_size_bytes(
                self._rows(batch_paths)
            ) > estimate_size_bytes(self._rows(snapshot_paths)):
                (self._copies / self.lake.batches(self.table)[-1]).write(self.read())

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        snapshot_paths, batch_paths = self._parts()
        df = self._rows(snapshot_paths + batch_paths)
        if self._keys:
            # Keys are unique within a batch, so partial aggregation before the shuffle won't help.
            df = df.repartition(*self._keys)
        return self._resolve(df).select(*self.table.columns)

    def _compacted_through(self) -> int:
        names = self._copies.names()
        return max(
            (int(name) for name in names if (self._copies / name).is_complete()),
            default=-1,
        )

    def _parts(self) -> tuple[list, list]:
        """Return the paths of the latest compacted snapshot, if any, and of subsequent batches."""
        last_compacted_id = self._compacted_through()
        uncompacted_ids = self.lake.batches(self.table, after=last_compacted_id)
        snapshot_paths = (
            [self._copies / last_compacted_id] if last_compacted_id >= 0 else []
        )
        return snapshot_paths, [
            self.lake.batch_folder(self.table, batch_id) for batch_id in uncompacted_ids
        ]

    def _rows(self, paths: list) -> DataFrame:
        return self.lake.spark.read.schema(self.table.ddl).parquet(*map(str, paths))
