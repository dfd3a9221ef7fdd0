"""Test ingestion of CSV deliveries. The malformed lines are synthetic test data."""

import csv
import os
import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from unittest.mock import Mock

import pytest

from ordermart.plans.delivery import delivery_refresh
from ordermart.plans.refresh import append_order_facts, stream_working_orders
from ordermart.schemas import FCT_ORDERS, LANDING_FILES, RAW_ORDERS, RAW_PROFILES
from ordermart.sources import deliveries
from ordermart.sources.deliveries import CUSTOMER_FEED, ORDER_FEED
from ordermart.sources.lakehouse import Lakehouse, UncommittedBatchError
from ordermart.sources.storage import temporary_snapshot
from tests.support import (
    assert_rows_equal,
    read_input_records,
    get_executed_plan,
    run_duckdb_statement,
    write_table,
)


def parse_feed_line(feed, line):
    # Mask lone carriage returns, which the csv module would treat as record terminators.
    (fields,) = csv.reader([line.replace("\r", "\1")], strict=True)
    first, second, third, fourth, fifth = (
        field.replace("\1", "\r") or None for field in fields
    )
    if feed is CUSTOMER_FEED and fifth:
        fifth = datetime.strptime(fifth, "%Y/%m/%d %H:%M")
    if feed is ORDER_FEED and third:
        third = float(third if re.fullmatch(r"-?[\d.]+", third) else "")
    return first, second, third, fourth, fifth


def read_feed(data_dir, feed):
    """Return the feed's parsed rows and malformed lines, each prefixed with its file ID."""
    loaded, malformed = [], []
    for file in read_input_records(data_dir, LANDING_FILES):
        if file["feed"] == feed.name:
            for line in filter(
                None, re.split("\r?\n", (file["file_bytes"] or b"").decode())[1:]
            ):
                try:
                    loaded.append((file["file_id"], *parse_feed_line(feed, line)))
                except (ValueError, csv.Error):
                    malformed.append((file["file_id"], line))
    return loaded, malformed


def test_customer_lines_are_either_loaded_or_quarantined(spark, data_dir, lake):
    loaded, malformed = read_feed(data_dir, CUSTOMER_FEED)
    assert_rows_equal(deliveries.ingest_customer_csv(spark, data_dir, lake), loaded)
    assert_rows_equal(
        lake.read(CUSTOMER_FEED.quarantine).select("file_id", "line"), malformed
    )


def test_order_lines_are_loaded_or_quarantined_exactly_once(spark, data_dir, lake):
    loaded, malformed = read_feed(data_dir, ORDER_FEED)
    deliveries.ingest_order_csv_stream(spark, data_dir, lake)
    assert_rows_equal(deliveries.ingest_order_csv_stream(spark, data_dir, lake), loaded)
    assert_rows_equal(
        lake.read(ORDER_FEED.quarantine).select("file_id", "line"), malformed
    )


def test_new_file_with_old_modification_time_is_loaded(lake, tmp_path):
    (tmp_path / "1.csv").write_text("header\nnew,,,,\n")
    deliveries.ingest_folder(lake, ORDER_FEED, str(tmp_path))
    (tmp_path / "archive.csv").write_text("header\nold,,,,\n")
    os.utime(tmp_path / "archive.csv", (1e9, 1e9))
    deliveries.ingest_folder(lake, ORDER_FEED, str(tmp_path))
    assert_rows_equal(
        lake.read(ORDER_FEED.table).select("file_id", "order_id"),
        [(1, "new"), (None, "old")],
    )


def test_refresh_between_failed_load_and_retry_creates_no_duplicates(
    lake, tmp_path, monkeypatch
):
    def fail_on_quarantine_write(table, df, batch_id):
        if table == ORDER_FEED.quarantine:
            raise OSError("made-up failure")
        Lakehouse.append_batch(lake, table, df, batch_id)

    (tmp_path / "1.csv").write_text("header\no1,C001,5,,\nbad\n")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(lake, "append_batch", fail_on_quarantine_write)
        deliveries.ingest_folder(lake, ORDER_FEED, str(tmp_path))
    append_order_facts(lake, stream_working_orders(lake, None))
    deliveries.ingest_folder(lake, ORDER_FEED, str(tmp_path))
    append_order_facts(lake, stream_working_orders(lake, None))
    assert (
        lake.read(FCT_ORDERS).count(),
        lake.read(ORDER_FEED.quarantine).count(),
    ) == (1, 1)


def test_reloading_folder_between_refreshes_is_idempotent(lake, tmp_path):
    (tmp_path / "1.csv").write_text("header\no1,C001,5,,\n")
    for _ in range(2):
        deliveries.ingest_folder(lake, ORDER_FEED, str(tmp_path))
        append_order_facts(lake, stream_working_orders(lake, None))
    assert (lake.read(RAW_ORDERS).count(), lake.read(FCT_ORDERS).count()) == (1, 1)


def test_quarantine_records_each_line_and_rejection_reason(spark, lake, tmp_path):
    files = {
        "orders": b'\no1,C1,5,,\n  \n\r\n\t\r\no2,C1,1e999,,\n"o3",C1\n',
        "customers": b"\xef\xbb\xbfheader\r\n\r\nC1,,,,2026/2/30 1:00",
    }
    rows = [
        (n, feed, "a.csv", datetime(2026, 1, 1), files[feed])
        for n, feed in enumerate(files)
    ]
    write_table(tmp_path, LANDING_FILES, rows)
    expected = [
        (0, "orders", "a.csv", 3, "  ", "bad_fields"),
        (0, "orders", "a.csv", 5, "\t", "bad_fields"),
        (0, "orders", "a.csv", 6, "o2,C1,1e999,,", "bad_amount"),
        (0, "orders", "a.csv", 7, '"o3",C1', "bad_fields"),
        (1, "customers", "a.csv", 3, "C1,,,,2026/2/30 1:00", "bad_time"),
    ]
    for _ in range(2):
        assert_rows_equal(
            deliveries.delivery_quarantine(spark, str(tmp_path), lake), expected
        )
    assert_rows_equal(lake.read(ORDER_FEED.table).select("order_id"), [("o1",)])


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    lake = Lakehouse.scratch(spark.newSession())
    lake.spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    (tmp_path / "1.csv").write_text("\n".join(map(str, range(1, 1000))))
    deliveries.ingest_folder(lake, ORDER_FEED, str(tmp_path))
    quarantined = lake.read(ORDER_FEED.quarantine).select("line_no", "line")
    assert_rows_equal(quarantined, [(n, str(n)) for n in range(2, 1000)])


def test_streaming_uncommitted_batch_raises(lake):
    (lake.folder(RAW_ORDERS) / "batch_id=0").create()
    with pytest.raises(UncommittedBatchError):
        stream_working_orders(lake, None)


def test_only_delivered_orders_join_to_delivered_profiles(spark, data_dir, tmp_path):
    # Prefix the delivery's customer IDs so that a plain batch run produces the expected history.
    def prefix_customer_id(row, index):
        return *row[:index], row[index] and f"new {row[index]}", *row[index + 1 :]

    def read_delivered_rows(feed):
        return [
            (*row[1:], datetime(2026, 1, 1)) for row in read_feed(data_dir, feed)[0]
        ]

    profiles, orders = (
        [tuple(row.values()) for row in read_input_records(data_dir, table)]
        for table in (RAW_PROFILES, RAW_ORDERS)
    )
    profiles += [
        prefix_customer_id(row, 0)
        for row in profiles + read_delivered_rows(CUSTOMER_FEED)
    ]
    write_table(tmp_path, RAW_PROFILES, profiles)
    write_table(
        tmp_path,
        RAW_ORDERS,
        orders
        + [prefix_customer_id(row, 1) for row in read_delivered_rows(ORDER_FEED)],
    )
    expected = run_duckdb_statement(
        str(tmp_path), "sem_regional_monthly_aov"
    ).to_pylist()
    assert_rows_equal(
        delivery_refresh(spark, data_dir), (row.values() for row in expected)
    )


def test_load_report_accounts_for_every_line(spark, odd_dir):
    expected = []
    for feed in (CUSTOMER_FEED, ORDER_FEED):
        loaded, malformed = (
            Counter(row[0] for row in rows) for rows in read_feed(odd_dir, feed)
        )
        for n in loaded | malformed:
            expected.append((feed.name, n, f"{n}.csv", loaded[n], malformed[n]))
    assert_rows_equal(deliveries.delivery_load_report(spark, odd_dir), expected)


def write_small_files(folder, count) -> list[str]:
    for n in range(count):
        (folder / f"{n}.csv").write_text(f"header\no{n},C001,5,,\nbad\n")
    return [str(path) for path in folder.iterdir()]


def test_file_listing_does_not_launch_one_task_per_file(spark, tmp_path):
    session = spark.newSession()
    sc = spark.sparkContext
    paths = write_small_files(tmp_path, 40 * sc.defaultParallelism)
    deliveries.stream_lines(session, str(tmp_path))
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    session.read.text(paths)
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("listing")
    assert (
        tracker.getStageInfo(tracker.getJobInfo(job_id).stageIds[0]).numTasks
        <= len(paths) / 10
    )


def test_small_deliveries_are_compacted_into_one_file(lake, tmp_path):
    write_small_files(tmp_path, 100)
    deliveries.ingest_folder(lake, ORDER_FEED, str(tmp_path))
    loaded = lake.read(ORDER_FEED.table)
    assert (loaded.count(), len(loaded.inputFiles())) == (100, 1)
    assert_rows_equal(lake.read(ORDER_FEED.quarantine).select("line_no"), [(3,)] * 100)


def test_lines_are_not_reparsed_for_each_table(lake, tmp_path):
    write_small_files(tmp_path, 1)
    lake.append_batch = Mock(wraps=lake.append_batch)
    deliveries.ingest_folder(lake, ORDER_FEED, str(tmp_path))
    plans = [
        get_executed_plan(call.args[1]) for call in lake.append_batch.call_args_list
    ]
    assert ["regexp_replace" in plan for plan in plans] == [False, False]


def test_delivery_is_materialized_once_during_ingestion(lake, tmp_path, monkeypatch):
    row_counts, file_name = [], f"{lake.prefix}.csv"

    @contextmanager
    def counting_snapshot(df):
        with temporary_snapshot(df) as snapshot:
            row_counts.append(snapshot.filter(snapshot.file_name == file_name).count())
            yield snapshot

    monkeypatch.setattr(deliveries, "temporary_snapshot", counting_snapshot)
    (tmp_path / file_name).write_text("header\n" + "o1,C001,5,,\n" * 99)
    deliveries.ingest_folder(lake, ORDER_FEED, str(tmp_path))
    assert [n for n in row_counts if n] == [100, 1]
    assert lake.read(ORDER_FEED.table).count() == 99


def test_only_first_line_is_treated_as_header_regardless_of_content(
    no_broadcast, tmp_path
):
    lake = Lakehouse.scratch(no_broadcast)
    files = [
        "h,C1,5,,\n,,,,\n,,,,",
        "\nh,C1,5,,\n\nbad",
        "h,C1,5,,",
        "\n\r\n",
        "bad\nbad\n",
        "",
    ]
    for n, text in enumerate(files):
        (tmp_path / f"{n}.csv").write_text(text)
    deliveries.ingest_folder(lake, ORDER_FEED, str(tmp_path))
    loaded = lake.read(ORDER_FEED.table).select("file_id", "order_id")
    assert_rows_equal(loaded, [(0, None), (0, None), (1, "h")])
    assert_rows_equal(
        lake.read(ORDER_FEED.quarantine).select("file_id", "line_no"), [(1, 4), (4, 2)]
    )


def test_load_fails_when_row_counts_do_not_reconcile(lake, tmp_path):
    def append_truncated_batch(table, df, batch_id):
        Lakehouse.append_batch(lake, table, df.limit(1), batch_id)

    (tmp_path / "1.csv").write_text("header\no1,C001,5,,\no2,C001,5,,\nbad\n")
    lake.append_batch = append_truncated_batch
    with pytest.raises(RuntimeError, match="1.csv do not add up"):
        deliveries.ingest_folder(lake, ORDER_FEED, str(tmp_path))
