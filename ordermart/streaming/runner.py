"""Run streaming queries until all available input is processed."""

from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from ordermart.schemas import Table
from ordermart.sources.change_log import ChangeLog
from ordermart.sources.lakehouse import CombineFn, Lakehouse


def process_available_batches(
    lake: Lakehouse,
    table: Table,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Pass each available micro-batch of `stream_df` to `write_batch`, then stop.

    The checkpoint is stored with the target `table`. An uncommitted batch is replayed with the
    same rows and batch ID, so `write_batch` must be idempotent.
    Exceptions from `write_batch` propagate to the caller.
    """
    errors = []

    def write_and_capture_error(batch_df: DataFrame, batch_id: int) -> None:
        try:
            write_batch(batch_df, batch_id)
        except Exception as exc:
            errors.append(exc)
            raise

    query = (
        stream_df.writeStream.foreachBatch(write_and_capture_error)
        .outputMode(output_mode)
        .option("checkpointLocation", str(lake.progress(table) / "stream"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()
    lake.register(table)


def merge_stream(
    lake: Lakehouse,
    table: Table,
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    combine: CombineFn,
) -> DataFrame:
    """Aggregate each new micro-batch, upsert it exactly once, and return the target table.

    The stored table is the only state. There is no watermark, so late data is never dropped.
    """

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        lake.merge_batch(table, aggregate_batch(batch_df), combine, batch_id)

    process_available_batches(lake, table, stream_df, upsert)
    return lake.read(table)


def upsert_stream(
    lake: Lakehouse,
    table: Table,
    changes: DataFrame,
    resolve: Callable[[DataFrame], DataFrame],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Like `merge_stream`, but use a `ChangeLog` for tables too large to rewrite per batch."""
    change_log = ChangeLog(lake, table, resolve, keys)
    process_available_batches(lake, table, changes, change_log.upsert)
    return change_log.read()
