"""Ingest delivered CSV files into the raw tables and quarantine malformed lines.

Each landing folder holds the files of one feed. Files are UTF-8 with a header and one record per
line. The numeric prefix of a file's name is its `file_id`.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.functions.text import sql_literal
from ordermart.operators.sizing import tasks_for_scan
from ordermart.schemas import (
    LANDING_FILES,
    ORDER_FIELDS,
    PROFILE_FIELDS,
    RAW_ORDERS,
    RAW_PROFILES,
    Table,
)
from ordermart.session import run_concurrently
from ordermart.sources.inputs import file_stream_reader, read_input
from ordermart.sources.lakehouse import Lakehouse
from ordermart.sources.storage import (
    Folder,
    resolve_arrow_file_system,
    temporary_snapshot,
)
from ordermart.streaming.runner import process_available_batches

# Format of the profile creation timestamp in delivered files.
CREATED_TS_FORMAT = "yyyy/M/d H:mm"

_DECIMAL_NUMBER_PATTERN = r"\A[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",][^,]*+|)'


@dataclass(frozen=True)
class Feed:
    """The schema, target table and validation rule of a CSV feed.

    `conversion` is a SQL expression that casts `typed_field` from a string. If the cast fails and
    returns null, the line is quarantined with `fault` as the reason.
    """

    name: str
    fields: str
    raw_table: Table
    typed_field: str
    conversion: str
    fault: str

    @property
    def table(self) -> Table:
        """The raw table, extended with each row's source file ID and name."""
        ddl = f"file_id bigint, {self.raw_table.ddl}, file_name string"
        return replace(self.raw_table, ddl=ddl)

    @property
    def quarantine(self) -> Table:
        comment = f"Lines of the {self.name} feed that could not be loaded, as they were delivered"
        ddl = "file_id bigint, file_name string, line_no bigint, line string, reason string"
        return Table("audit", f"malformed_{self.name}", ddl, comment)


CUSTOMER_FEED = Feed(
    "customers",
    PROFILE_FIELDS,
    RAW_PROFILES,
    "created_ts",
    rf"""IF(created_ts RLIKE r'\A(?!0000)\d{{4}}/\d\d?/\d\d? \d\d?:\d\d\z',
            try_to_timestamp(created_ts, '{CREATED_TS_FORMAT}'), NULL)""",
    "bad_time",
)
ORDER_FEED = Feed(
    "orders",
    ORDER_FIELDS,
    RAW_ORDERS,
    "amount",
    f"""IF(amount RLIKE {sql_literal(_DECIMAL_NUMBER_PATTERN)}
           AND abs(try_cast(amount AS DOUBLE)) < double('Infinity'), double(amount), NULL)""",
    "bad_amount",
)


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every line in a landing folder, with its file's name and arrival time.

    Uses the text reader because the CSV reader drops blank-looking lines and loses the raw text.
    """
    return (
        file_stream_reader(spark)
        .text(folder, lineSep="\n")
        .selectExpr(
            "_metadata.file_name",
            "_metadata.file_modification_time AS loaded_at",
            "struct(_metadata.file_path, _metadata.file_block_start) AS split",
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
    )


def compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each file split's line number offset (`shift`) and data line count (`n_data_lines`).

    Large files are read in multiple splits. A line's number in its file is `place + shift`, so
    `place` must be consecutive within each split.
    """
    split_stats = lines.groupBy("split", "file_name").agg(
        F.expr("min(place) AS first"),
        F.expr("count(*) AS n"),
        F.expr("min(IF(line != '', place, NULL)) AS first_filled"),
        F.expr("count_if(line != '') AS n_filled"),
    )
    running_total = "sum(n) OVER (PARTITION BY split.file_path ORDER BY split)"
    n_data_lines = "n_filled - IF(first_filled + shift = 1, 1, 0) AS n_data_lines"
    offsets = split_stats.withColumn(
        "shift", F.expr(f"{running_total} - n - first + 1")
    )
    return offsets.selectExpr("split", "file_name", "shift", n_data_lines)


def extract_data_lines(lines: DataFrame, split_offsets: DataFrame) -> DataFrame:
    """Add `line_no` from the `compute_split_offsets` result, and drop headers and empty lines."""
    offsets = split_offsets.select("split", "shift")
    numbered_lines = lines.join(offsets, "split").withColumn(
        "line_no", F.expr("place + shift")
    )
    return numbered_lines.filter("line_no > 1 AND line != ''")


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse lines into the feed's columns (null if empty), setting `reason` on malformed lines."""
    names = StructType.fromDDL(feed.fields).names
    record_pattern = sql_literal(rf"\A{','.join([_CSV_FIELD_PATTERN] * len(names))}\z")
    # Lines never contain a line feed, so it is a safe delimiter for the captured fields.
    replacement = r"\n".join(f"${group}" for group in range(1, len(names) + 1))
    fields_sql = (
        rf"split(regexp_replace(line, {record_pattern}, '{replacement}'), '\n')"
    )

    def build_field_sql(index: int) -> str:
        field = f"get(fields, {index})"
        unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
        return f"""nullif(IF(startswith({field}, '"'), {unquoted}, {field}), '')"""

    return (
        lines.selectExpr(
            "*",
            "try_cast(regexp_extract(file_name, '^-?[0-9]+', 0) AS BIGINT) AS file_id",
            f"explode(array({fields_sql})) AS fields",
        )
        .selectExpr(
            "*", *(f"{build_field_sql(i)} AS {name}" for i, name in enumerate(names))
        )
        .withColumn("typed", F.expr(feed.conversion))
        .withColumns(
            {
                feed.typed_field: F.expr("typed"),
                "reason": F.expr(f"""
                    CASE WHEN size(fields) != {len(names)} THEN 'bad_fields'
                         WHEN {feed.typed_field} IS NOT NULL AND typed IS NULL THEN '{feed.fault}'
                    END"""),
            }
        )
        .drop("fields", "typed")
    )


def load_lines(lake: Lakehouse, feed: Feed, lines: DataFrame, batch_id: int) -> None:
    """Write each data line of a batch to either the raw table or the quarantine table.

    Committed batches are not overwritten, because a refresh may already have read them. Raises
    `RuntimeError` if a file's row count across both tables differs from its data line count.
    """

    def append_if_absent(table: Table, df: DataFrame) -> DataFrame:
        if not lake.has_batch(table, batch_id):
            lake.append_batch(table, df, batch_id)
        stored_df = lake.read(table, "batch_id").filter(f"batch_id = {batch_id}")
        return stored_df.selectExpr("file_name", "-1")

    # Coalesce to avoid small output files: Spark packs few input files into a task, however small
    # they are, and each task writes its own file.
    lines = lines.coalesce(tasks_for_scan(lines))
    indexed_lines = lines.withColumn("place", F.monotonically_increasing_id())
    with (
        temporary_snapshot(parse_lines(indexed_lines, feed)) as parsed_lines,
        temporary_snapshot(compute_split_offsets(parsed_lines)) as split_offsets,
    ):
        data_lines = extract_data_lines(parsed_lines, split_offsets)
        loaded, quarantined = run_concurrently(
            lake.spark,
            lambda: append_if_absent(feed.table, data_lines.filter("reason IS NULL")),
            lambda: append_if_absent(
                feed.quarantine, data_lines.filter("reason IS NOT NULL")
            ),
        )
        expected_counts = split_offsets.selectExpr("file_name", "n_data_lines AS n")
        signed_counts = expected_counts.union(loaded).union(quarantined)
        if (
            mismatch := signed_counts.groupBy("file_name")
            .sum("n")
            .filter("`sum(n)` != 0")
            .first()
        ):
            raise RuntimeError(
                f"The stored lines of {mismatch.file_name} do not add up"
            )


def ingest_folder(lake: Lakehouse, feed: Feed, folder: str) -> None:
    """Incrementally load new files from the feed's landing folder, each exactly once."""
    process_available_batches(
        lake,
        feed.table,
        stream_lines(lake.spark, folder),
        partial(load_lines, lake, feed),
    )
    lake.register(feed.quarantine)


def build_load_report(lake: Lakehouse, feed: Feed) -> DataFrame:
    """Count the loaded and quarantined lines of each file that has data lines."""
    loaded = lake.read(feed.table).selectExpr("file_id", "file_name", "true AS loaded")
    return (
        loaded.union(
            lake.read(feed.quarantine).selectExpr("file_id", "file_name", "false")
        )
        .groupBy(F.lit(feed.name).alias("feed"), "file_id", "file_name")
        .agg(
            F.expr("count_if(loaded) AS n_loaded"),
            F.expr("count_if(NOT loaded) AS n_malformed"),
        )
    )


def land_files(files: DataFrame, folder: Folder) -> None:
    """Write each non-empty delivery to the folder as `<file_id>.csv`, on the executors."""
    uri = folder.create().uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_arrow_file_system(uri)
        for batch in batches:
            for file in batch.to_pylist():
                # Readers skip dot-prefixed names, so they never see a partially written file.
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as output:
                    output.write(file["file_bytes"])
                file_system.move(temp_path, f"{path}/{file['file_id']}.csv")
            yield batch.select(["file_id"])

    contents = files.filter("length(file_bytes) > 0").selectExpr(
        "file_id", "file_bytes"
    )
    contents.mapInArrow(write_files, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()


def read_stored_deliveries(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the feed's rows from the `landing_files` table."""
    return read_input(spark, data_dir, LANDING_FILES).filter(f"feed = '{feed.name}'")


def landing_folder(lake: Lakehouse, feed: Feed) -> Folder:
    return lake.root / "landing" / feed.name


def ingest_deliveries(lake: Lakehouse, data_dir: str) -> None:
    """Land the stored deliveries of both feeds and load those not yet ingested."""

    def ingest(feed: Feed) -> None:
        folder = landing_folder(lake, feed)
        land_files(read_stored_deliveries(lake.spark, data_dir, feed), folder)
        ingest_folder(lake, feed, str(folder))

    run_concurrently(
        lake.spark, lambda: ingest(CUSTOMER_FEED), lambda: ingest(ORDER_FEED)
    )


def delivery_load_report(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest both feeds and report line counts per file, so senders can fix malformed lines."""
    lake = lake or Lakehouse.scratch(spark)
    ingest_deliveries(lake, data_dir)
    return build_load_report(lake, CUSTOMER_FEED).union(
        build_load_report(lake, ORDER_FEED)
    )


def delivery_quarantine(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Ingest both feeds and return the quarantined lines with their original file names."""
    lake = lake or Lakehouse.scratch(spark)
    ingest_deliveries(lake, data_dir)
    lines = (
        lake.read(CUSTOMER_FEED.quarantine)
        .union(lake.read(ORDER_FEED.quarantine))
        .drop("file_name")
    )
    return lines.join(read_input(spark, data_dir, LANDING_FILES), "file_id").selectExpr(
        "file_id", "feed", "file_name", "line_no", "line AS line_text", "reason"
    )


def ingest_customer_csv(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Land and ingest the delivered customer files, and return the raw table's rows."""
    lake = lake or Lakehouse.scratch(spark)
    folder = landing_folder(lake, CUSTOMER_FEED)
    land_files(read_stored_deliveries(spark, data_dir, CUSTOMER_FEED), folder)
    ingest_folder(lake, CUSTOMER_FEED, str(folder))
    return lake.read(CUSTOMER_FEED.table).drop("loaded_at", "file_name")


def ingest_order_csv_stream(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Stream the delivered order files into the raw table, and return its rows.

    The files land in two groups, split by arrival time. The stream stops and resumes in between.
    """
    lake = lake or Lakehouse.scratch(spark)
    folder = landing_folder(lake, ORDER_FEED)
    files = read_stored_deliveries(spark, data_dir, ORDER_FEED)
    cutoff = files.selectExpr("bigint(avg(unix_seconds(landed_at)))").first()[0] or 0
    for comparison in ("<=", ">"):
        land_files(
            files.filter(f"unix_seconds(landed_at) {comparison} {cutoff}"), folder
        )
        ingest_folder(lake, ORDER_FEED, str(folder))
    return lake.read(ORDER_FEED.table).drop("loaded_at", "file_name")
