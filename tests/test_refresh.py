"""Tests for table storage and refresh: reruns, restarts and history. Customer data is synthetic."""

import os
from datetime import date, datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermart.operators import joins
from ordermart.plans import merges, publish, repair
from ordermart.plans.backfill import (
    RefreshInterrupted,
    interrupt_at,
    compute_restatement,
)
from ordermart.plans.definitions import get_latest_profiles
from ordermart.plans.mart import Mart
from ordermart.plans.refresh import RULE_COUNTS, refresh, refresh_facts, refresh_from
from ordermart.schemas import (
    DIM_CUSTOMERS,
    FCT_ORDERS,
    FCT_ORDERS_EXTENDED,
    PUBLISHED_TABLES,
    RAW_ORDERS,
    RAW_PROFILES,
    REGIONAL_AOV,
    Table,
)
from ordermart.serving.summaries import customer_summary, regional_summary
from ordermart.sources.change_log import COMPACT_AFTER_BATCHES, ChangeLog
from ordermart.sources.inputs import BATCH_BYTES_SETTING, SchemaMismatch
from ordermart.sources.lakehouse import Lakehouse
from ordermart.sources.storage import new_temp_folder
from ordermart.streaming.orders import (
    stream_order_quality,
    update_order_state,
    update_rolling_aov,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    get_executed_plan,
    collect_rows,
    write_table,
)

LOADED_AT = datetime(2025, 11, 1)
PROFILES = [
    ("K1", "Ann", "ann@old.test", "tw", datetime(2025, 9, 5), LOADED_AT),
    ("K1", "Ann", "ann_new.test", "JP", datetime(2025, 10, 5), LOADED_AT),
    ("K2", "Bo", None, " US", datetime(2025, 1, 2), LOADED_AT),
    ("K3", "Cy", "@", "usa", datetime(2025, 1, 3), LOADED_AT),
    ("K4", "Di", "Di@X.test", "Japan", datetime(2025, 1, 4), LOADED_AT),
]
ORDERS = [
    ("o1", "K1", 10.00, "done", "2025-01-05", LOADED_AT),
    ("o2", "K1", 10.01, "cancelled", "2025/01/31", LOADED_AT),
    ("o3", "K4", 100.00, "done", "20250115", LOADED_AT),
    ("o4", "K1", 30.00, "done", "2025-02-01", LOADED_AT),
    ("o5", "K2", 0.00, "done", "2025-01-06", LOADED_AT),
    ("o6", "K2", -5.00, "done", "2025-01-07", LOADED_AT),
    ("o7", "K2", None, "done", "2025-01-08", LOADED_AT),
    ("o8", "K3", 7.00, "done", "2025/1/5", LOADED_AT),
    ("o9", "K9", 8.00, "done", "2025-01-09", LOADED_AT),
    (None, "K2", 9.00, "done", "2025-03-01", LOADED_AT),
]
EXPECTED_REGIONAL_SUMMARY = [
    (None, "2025-01", 1, 8.00, 8.00),
    ("Japan", "2025-01", 3, 120.01, 40.00),
    ("Japan", "2025-02", 1, 30.00, 30.00),
    ("United States", None, 1, 7.00, 7.00),
    ("Unknown", "2025-03", 0, 9.00, None),
]


def append_load(lake, load_no, orders=(), profiles=()):
    lake.append_batch(
        RAW_ORDERS, make_df(lake.spark, RAW_ORDERS.ddl, orders).coalesce(1), load_no
    )
    lake.append_batch(
        RAW_PROFILES, make_df(lake.spark, RAW_PROFILES.ddl, profiles), load_no
    )


def collect_regional_summary(lake):
    return collect_rows(regional_summary(Mart.stored(lake)))


def reopen_lakehouse(lake):
    return Lakehouse(lake.spark, str(lake.root), lake.prefix)


def test_history_is_preserved_until_full_refresh_restates_it(spark, lake):
    append_load(lake, 1, ORDERS, PROFILES)
    refresh_from(lake, None)
    assert collect_regional_summary(lake) == EXPECTED_REGIONAL_SUMMARY
    assert collect_rows(lake.read(RULE_COUNTS)) == [("valid_amount", 7, 3)]

    new_profiles = [
        ("K1", "Ann", "", "TW", LOADED_AT, LOADED_AT),
        ("K9", "Ed", "", "jp", LOADED_AT, LOADED_AT),
    ]
    new_orders = [
        ("o10", "K1", 5.0, "done", "2025-04-01", LOADED_AT),
        ("late", "K4", 20.0, "done", "2025-01-20", LOADED_AT),
    ]
    append_load(lake, 2, new_orders, new_profiles)
    refresh_from(reopen_lakehouse(lake), None)
    assert {*collect_regional_summary(lake)} - {*EXPECTED_REGIONAL_SUMMARY} == {
        ("Japan", "2025-01", 4, 140.01, 35.00),
        ("Taiwan", "2025-04", 1, 5.00, 5.00),
    }
    assert collect_rows(customer_summary(Mart.stored(lake), ["K1"])) == [
        ("K1", "Ann", "Japan", "ALL", 3, 50.01, 16.67),
        ("K1", "Ann", "Taiwan", "ALL", 1, 5.00, 5.00),
    ]
    assert_rows_equal(
        compute_restatement(lake.read(FCT_ORDERS_EXTENDED), lake.read(DIM_CUSTOMERS)),
        [
            ("2025-01", None, "Japan", 1, 1, 8.00),
            ("2025-01", "Japan", "Taiwan", 2, 1, 20.01),
            ("2025-02", "Japan", "Taiwan", 1, 1, 30.00),
        ],
    )

    refresh_from(lake, None, full=True)
    restated = Mart.at(spark, str(lake.root))
    restated_summary = customer_summary(restated, ["K1"])
    assert collect_rows(restated_summary) == [
        ("K1", "Ann", "Taiwan", "ALL", 4, 55.01, 13.75)
    ]
    for table in PUBLISHED_TABLES:
        assert spark.catalog.getTable(lake.name(table)).description == table.comment
        assert spark.table(lake.name(table)).schema == table.schema
        assert_rows_equal(spark.table(lake.name(table)), collect_rows(restated[table]))


@pytest.mark.parametrize(
    "table", [FCT_ORDERS, FCT_ORDERS_EXTENDED], ids=lambda table: table.name
)
def test_partially_written_batch_is_retried_without_duplicates(spark, lake, table):
    append_load(lake, 1, ORDERS[:4])
    append_load(lake, 2, ORDERS[4:])
    orders = lake.read_stream(RAW_ORDERS, files_per_batch=1)
    profiles = make_df(spark, RAW_PROFILES.ddl, PROFILES)
    with pytest.raises(RefreshInterrupted):
        refresh(lake, orders, profiles, partial(interrupt_at, table))
    assert lake.read(FCT_ORDERS).count() == (4 if table == FCT_ORDERS else 7)
    assert not lake.folder(REGIONAL_AOV).exists()

    for marker in Path(str(lake.root).removeprefix("file:")).glob(
        "*/*/generation_0/*/_SUCCESS"
    ):
        marker.unlink()
    refresh(reopen_lakehouse(lake), orders, profiles)
    assert collect_regional_summary(lake) == EXPECTED_REGIONAL_SUMMARY
    assert_rows_equal(
        lake.read(RULE_COUNTS), [("valid_amount", 4, 0), ("valid_amount", 3, 3)]
    )


def test_rerun_appends_no_facts_and_overwrites_dimension(spark, lake, tmp_path):
    write_table(tmp_path, RAW_ORDERS, ORDERS)
    write_table(tmp_path, RAW_PROFILES, PROFILES)
    first_run_rows = collect_rows(
        publish.fct_orders_extended(spark, str(tmp_path), lake)
    )
    write_table(tmp_path, RAW_PROFILES, PROFILES[:1])
    assert_rows_equal(
        publish.fct_orders_extended(spark, str(tmp_path), lake), first_run_rows
    )
    assert spark.table(lake.name(DIM_CUSTOMERS)).count() == 1


def test_empty_raw_tables_publish_empty_tables(spark, tmp_path):
    write_table(tmp_path, RAW_ORDERS, [])
    write_table(tmp_path, RAW_PROFILES, [])
    metrics = publish.full_refresh(spark, str(tmp_path)).drop("layer", "table_name")
    assert_rows_equal(metrics, [(0, None, None)] + [(0, 0, 0.0)] * 5)


def test_raw_table_with_schema_mismatch_is_rejected(spark, lake, tmp_path):
    write_table(tmp_path, RAW_PROFILES, PROFILES)
    orders = make_df(spark, RAW_ORDERS.ddl, ORDERS).drop("status")
    orders = orders.withColumn("amount", orders.amount.cast("string"))
    orders.write.parquet(str(tmp_path / f"{RAW_ORDERS.name}.parquet"))
    with pytest.raises(
        SchemaMismatch, match="amount should be double.*status should be string"
    ):
        refresh_from(lake, str(tmp_path))


def test_merge_rewrites_only_affected_months_and_is_idempotent(spark, lake):
    customers = get_latest_profiles(make_df(spark, RAW_PROFILES.ddl, PROFILES))

    def merge(load_no, orders):
        merges.merge_order_load(
            lake, make_df(spark, RAW_ORDERS.ddl, orders), customers, load_no
        )
        return {*lake.read(merges.MERGED_MONTHLY_STATS).inputFiles()}

    files_before = merge(1, ORDERS)
    files_after = merge(2, [ORDERS[3], ORDERS[7]])
    assert (len(files_before), len(files_before & files_after)) == (4, 2)
    assert merge(2, ORDERS) == merge(3, []) == files_after
    changed = spark.table(lake.name(merges.MERGED_MONTHLY_STATS)).filter(
        "last_load = 2"
    )
    assert_rows_equal(
        changed.select("customer_id", "total_order_amount"),
        [("K1", 60.0), ("K3", 14.0)],
    )


def test_profile_upsert_is_idempotent(spark, lake):
    profiles = make_df(spark, RAW_PROFILES.ddl, PROFILES)
    merges.upsert_profiles(lake, profiles, 1)
    merges.upsert_profiles(lake, profiles, 2)
    expected = [
        (*row, "unchanged") for row in collect_rows(get_latest_profiles(profiles))
    ]
    assert_rows_equal(merges.read_merged_customers(lake), expected)


@pytest.mark.parametrize("failing_load", [1, 2])
def test_merge_interrupted_during_publish_is_applied_exactly_once(
    lake, monkeypatch, failing_load
):
    def delete_files_and_fail(table):
        for file in lake.read(table).inputFiles():
            os.unlink(file.removeprefix("file://"))
        raise RefreshInterrupted

    customers = get_latest_profiles(make_df(lake.spark, RAW_PROFILES.ddl, PROFILES))
    for load_no in (1, 2):
        append_load(lake, load_no, ORDERS[:1])
        if load_no == failing_load:
            monkeypatch.setattr(lake, "register", delete_files_and_fail)
            with pytest.raises(RefreshInterrupted):
                update_rolling_aov(lake, lake.read_stream(RAW_ORDERS), customers)
        windows = update_rolling_aov(
            reopen_lakehouse(lake), lake.read_stream(RAW_ORDERS), customers
        )
    assert collect_rows(windows.drop("window_start")) == [("Japan", 2, 20.0, 10.0)] * 7


@pytest.mark.parametrize("failing_load, committed", [(1, False), (2, False), (2, True)])
def test_interrupted_upsert_is_applied_exactly_once(lake, failing_load, committed):
    def write_and_fail(table, df, batch_id):
        Lakehouse.append_batch(lake, table, df, batch_id)
        if not committed:
            os.unlink(
                f"{lake.batch_folder(table, batch_id)}/_SUCCESS".removeprefix("file:")
            )
        raise RefreshInterrupted

    lake.append_batch = write_and_fail
    for load_no in (1, 2):
        append_load(reopen_lakehouse(lake), load_no, ORDERS[:1])
        if load_no == failing_load:
            with pytest.raises(RefreshInterrupted):
                update_order_state(lake, lake.read_stream(RAW_ORDERS))
        state = update_order_state(reopen_lakehouse(lake), lake.read_stream(RAW_ORDERS))
    assert collect_rows(state) == [
        ("o1", "K1", 10.0, "done", date(2025, 1, 5), LOADED_AT, 2)
    ]


def test_pending_merge_is_completed_before_next_merge(spark, lake):
    customers = get_latest_profiles(make_df(spark, RAW_PROFILES.ddl, PROFILES))
    order = make_df(spark, RAW_ORDERS.ddl, ORDERS[:1])
    merges.merge_order_load(lake, order, customers, 1)
    lake._write = Mock(side_effect=RefreshInterrupted)
    with pytest.raises(RefreshInterrupted):
        merges.merge_order_load(lake, order, customers, 2)
    merges.merge_order_load(reopen_lakehouse(lake), order, customers, 3)
    merges.merge_order_load(reopen_lakehouse(lake), order, customers, 2)
    assert collect_rows(
        lake.read(merges.MERGED_MONTHLY_STATS).select("total_order_amount")
    ) == [(30.0,)]


def list_parquet_files(lake) -> set[Path]:
    return set(Path(str(lake.root).removeprefix("file:")).rglob("*.parquet"))


def count_parquet_rows(spark, files) -> int:
    return spark.read.parquet(*map(str, files)).count()


def test_upsert_writes_only_new_batch(spark, lake):
    append_load(lake, 1, [(f"o{n}", *ORDERS[0][1:]) for n in range(20_000)])
    update_order_state(lake, lake.read_stream(RAW_ORDERS))
    append_load(lake, 2, ORDERS[:4])
    files_before = list_parquet_files(lake)
    state = update_order_state(lake, lake.read_stream(RAW_ORDERS))
    assert count_parquet_rows(spark, list_parquet_files(lake) - files_before) == 4
    assert collect_rows(state.selectExpr("count(*)", "sum(n_records)")) == [
        (20_000, 20_004)
    ]


def test_change_log_is_compacted_after_batch_threshold(spark, lake):
    table = Table("audit", "tallies", "key bigint, n bigint", "")
    log = ChangeLog(
        lake, table, lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
    )
    assert log.read().isEmpty()
    for batch_id in [*range(1, COMPACT_AFTER_BATCHES + 3), 3]:
        log.upsert(make_df(spark, table.ddl, [(batch_id % 2, 1)]), batch_id)
    assert_rows_equal(log.read(), [(0, 9), (1, 9)])
    assert len(log.read().inputFiles()) == 3
    with pytest.raises(ValueError, match="too late"):
        log.upsert(log.read(), 0)


def test_refresh_without_new_data_writes_nothing(lake):
    append_load(lake, 1, ORDERS, PROFILES)
    refresh_from(lake, None)
    files_before = list_parquet_files(lake)
    refresh(lake, lake.read_stream(RAW_ORDERS), raw_profiles=None)
    assert (
        list_parquet_files(lake) == files_before
        and collect_regional_summary(lake) == EXPECTED_REGIONAL_SUMMARY
    )


def test_size_limited_batches_process_all_input(spark):
    lake = Lakehouse.scratch(spark.newSession())
    lake.spark.conf.set(BATCH_BYTES_SETTING, "100")
    append_load(lake, 1, ORDERS[:4], PROFILES)
    append_load(lake, 2, ORDERS[4:])
    refresh_from(lake, None)
    assert (
        lake.batches(FCT_ORDERS) == [0, 1]
        and collect_regional_summary(lake) == EXPECTED_REGIONAL_SUMMARY
    )


def test_interrupted_repair_resumes_without_rewriting_matched_orders(spark, lake):
    def refresh_and_repair(lake, profiles):
        profiles_df = make_df(spark, RAW_PROFILES.ddl, profiles)
        repair.refresh_and_repair(lake, lake.read_stream(RAW_ORDERS), profiles_df)

    append_load(lake, 1, ORDERS)
    refresh_and_repair(lake, PROFILES)
    matched_files = set(lake.batch_folder(FCT_ORDERS_EXTENDED, 0).names())
    lake.rewrite_batch = Mock(side_effect=RefreshInterrupted)
    with pytest.raises(RefreshInterrupted):
        refresh_and_repair(lake, [("K9", "Ed", "", "tw", LOADED_AT, LOADED_AT)])
    refresh_and_repair(
        reopen_lakehouse(lake), [("K9", "Ed", "", "jp", LOADED_AT, LOADED_AT)]
    )
    assert {*collect_regional_summary(lake)} ^ {*EXPECTED_REGIONAL_SUMMARY} == {
        EXPECTED_REGIONAL_SUMMARY[0],
        ("Taiwan", *EXPECTED_REGIONAL_SUMMARY[0][1:]),
    }
    assert lake.read(repair.REPAIRED_ORDERS).count() == 1
    assert set(lake.batch_folder(FCT_ORDERS_EXTENDED, 0).names()) == matched_files


def test_order_quality_resumes_without_double_counting(
    spark, lake, tmp_path, monkeypatch
):
    def append_orders(orders):
        df = make_df(spark, RAW_ORDERS.ddl, orders)
        df.write.mode("append").parquet(str(tmp_path / f"{RAW_ORDERS.name}.parquet"))

    append_orders(ORDERS[:5])
    stream_order_quality(spark, str(tmp_path), lake)
    append_orders(ORDERS[5:])
    monkeypatch.setattr(lake, "register", Mock(side_effect=RefreshInterrupted))
    with pytest.raises(RefreshInterrupted):
        stream_order_quality(spark, str(tmp_path), lake)
    resumed = stream_order_quality(spark, str(tmp_path), reopen_lakehouse(lake))
    assert collect_rows(resumed) == [(LOADED_AT.date(), 10, 3, 0.3, 1, 1, 6)]


def test_register_does_not_replace_existing_managed_table(spark, lake):
    spark.sql(f"CREATE DATABASE {lake.prefix}{DIM_CUSTOMERS.layer}")
    spark.range(3).write.saveAsTable(lake.name(DIM_CUSTOMERS))
    with pytest.raises(FileExistsError):
        lake.register(DIM_CUSTOMERS)
    assert spark.table(lake.name(DIM_CUSTOMERS)).count() == 3


def test_temp_folder_is_under_checkpoint_dir(spark):
    assert str(new_temp_folder(spark, "trial")).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temp_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_folder(SimpleNamespace(sparkContext=context, conf={}), "trial")


def test_order_load_is_aggregated_before_customer_join(spark, lake):
    lake.merge_batch = Mock()
    customers = get_latest_profiles(make_df(spark, RAW_PROFILES.ddl, PROFILES))
    merges.merge_order_load(lake, make_df(spark, RAW_ORDERS.ddl, ORDERS), customers, 1)
    plan = get_executed_plan(lake.merge_batch.call_args.args[1])
    assert plan.index("Join") < plan.index("partial_count")


def test_only_low_cardinality_order_columns_are_dictionary_encoded(lake):
    append_load(lake, 1, ORDERS * 20)
    (file,) = lake.read(RAW_ORDERS).inputFiles()
    row_group = pq.read_metadata(file.removeprefix("file://")).row_group(0)
    dict_encoded = [
        any("DICTIONARY" in name for name in row_group.column(i).encodings)
        for i in range(5)
    ]
    assert dict_encoded == [False, False, False, True, True]


def test_reading_order_state_sorts_once(lake):
    append_load(lake, 1, ORDERS)
    assert (
        get_executed_plan(update_order_state(lake, lake.read_stream(RAW_ORDERS))).count(
            "Sort ["
        )
        == 1
    )


def track_dimension_rows_read(lake):
    """Patch ``lake.read`` and return an accumulator counting the customer dimension rows read."""
    rows_read = lake.spark.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def read_spy(table, *extra_columns):
        df = Lakehouse.read(lake, table, *extra_columns)
        return df.filter(count_row_udf()) if table == DIM_CUSTOMERS else df

    lake.read = read_spy
    return rows_read


def test_refresh_writes_matched_and_unmatched_orders_from_single_join(lake):
    append_load(lake, 1, ORDERS, PROFILES)
    rows_read = track_dimension_rows_read(lake)
    refresh_facts(
        lake,
        lake.read_stream(RAW_ORDERS),
        lake.read(RAW_PROFILES),
        unmatched_apart=True,
    )
    assert rows_read.value == 4
    assert lake.batches(FCT_ORDERS_EXTENDED) == [-1, 0]
    stored = lake.read(FCT_ORDERS_EXTENDED, "batch_id").select("order_id", "batch_id")
    assert_rows_equal(
        stored, [("o9", -1), *((o, 0) for o in ("o1", "o2", "o3", "o4", "o8", None))]
    )
    assert lake.spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_refresh_detects_hot_keys_in_single_task(no_broadcast, monkeypatch):
    lake = Lakehouse.scratch(no_broadcast)
    original_hot_keys = joins.hot_keys
    samples_by_key = {}

    def hot_keys_spy(df, key):
        detected_keys = original_hot_keys(df, key)
        samples_by_key.update(dict.fromkeys(detected_keys, df))
        return detected_keys

    monkeypatch.setattr(joins, "hot_keys", hot_keys_spy)
    customer_ids = ["busy", "busy", "K1", None]
    for load_no in (1, 2, 3):
        append_load(
            lake,
            load_no,
            [("o", customer_id, *ORDERS[0][2:]) for customer_id in customer_ids],
            PROFILES,
        )
    refresh_facts(lake, lake.read_stream(RAW_ORDERS), lake.read(RAW_PROFILES))
    stored = lake.read(FCT_ORDERS_EXTENDED).select("customer_id", "country")
    assert_rows_equal(stored, [*zip(customer_ids, [None, None, "Japan", None])] * 3)
    assert samples_by_key["busy"].rdd.getNumPartitions() == 1


def test_repair_reads_dimension_once(spark, lake):
    append_load(lake, 1, ORDERS, PROFILES[:2])
    refresh_facts(
        lake,
        lake.read_stream(RAW_ORDERS),
        lake.read(RAW_PROFILES),
        unmatched_apart=True,
    )
    lake.replace(
        DIM_CUSTOMERS, get_latest_profiles(make_df(spark, RAW_PROFILES.ddl, PROFILES))
    )
    rows_read = track_dimension_rows_read(lake)
    repair.repair_orders(lake)
    assert rows_read.value == 4
    assert_rows_equal(
        lake.read(repair.REPAIRED_ORDERS).select("order_id"),
        [("o3",), ("o8",), (None,)],
    )


def load_and_repair(lake, load_no, orders=(), profiles=()):
    append_load(lake, load_no, orders, profiles)
    repair.refresh_and_repair(
        lake, lake.read_stream(RAW_ORDERS), lake.read(RAW_PROFILES)
    )


def test_repair_does_not_rejoin_new_orders_to_unchanged_dimension(lake):
    rows_read = track_dimension_rows_read(lake)
    load_and_repair(lake, 1, ORDERS, PROFILES)
    assert rows_read.value == 4
    assert (
        collect_regional_summary(lake) == EXPECTED_REGIONAL_SUMMARY
        and lake.read(repair.REPAIRED_ORDERS).isEmpty()
    )


def test_completed_repair_log_is_not_reread(lake):
    load_and_repair(lake, 1, ORDERS, PROFILES[:2])
    load_and_repair(lake, 2, profiles=PROFILES[2:])
    files_before, lake.read = list_parquet_files(lake), Mock(wraps=lake.read)
    repair.repair_orders(lake)
    tables_read = [call.args[0] for call in lake.read.call_args_list]
    assert tables_read == [FCT_ORDERS_EXTENDED, DIM_CUSTOMERS]
    assert (
        list_parquet_files(lake) == files_before
        and collect_regional_summary(lake) == EXPECTED_REGIONAL_SUMMARY
    )


def test_repair_preserves_null_empty_and_duplicate_ids(no_broadcast):
    def make_orders(*id_pairs):
        return [(*pair, 1.0, None, None, LOADED_AT) for pair in id_pairs]

    lake = Lakehouse.scratch(no_broadcast)
    append_load(lake, 1, make_orders(("o1", "K1"), ("o1", "K1"), ("o2", None)))
    refresh_from(lake, None)
    load_and_repair(lake, 2, make_orders((None, "K1"), ("o3", "")))
    profiles = [
        (key, None, None, None, None, LOADED_AT) for key in ("K1", "K1", "", None)
    ]
    load_and_repair(lake, 3, make_orders(("o4", "K1"), ("o5", "K2")), profiles)
    repaired = lake.read(repair.REPAIRED_ORDERS).select("order_id", "order_batch")
    assert_rows_equal(repaired, [("o1", 0), ("o1", 0), (None, -2), ("o3", -2)])
    assert collect_regional_summary(lake) == [
        (None, None, 2, 2.0, 1.0),
        ("Unknown", None, 4, 5.0, 1.25),
    ]


@pytest.mark.parametrize(
    "again", [[], [(3, 0)], [(-3, -1)], [(3, 0), (-3, -1), (None, 0)]]
)
def test_split_batch_retry_fully_overwrites_first_attempt(spark, lake, again):
    table = Table("audit", "numbers", "n bigint", "")
    lake.append_batch(table, make_df(spark, table.ddl, [(7,)]), 1)
    for rows in ([(2,), (-2,)], [(n,) for n, _ in again]):
        lake.append_split_batch(table, make_df(spark, table.ddl, rows), 0, "n < 0", -1)
    assert lake.batches(table) == [-1, 0, 1]
    assert_rows_equal(lake.read(table, "batch_id"), [(7, 1), *again])


def test_large_order_file_is_split_into_row_groups(spark, lake):
    numbers = spark.range(300_000, numPartitions=1)
    orders = numbers.crossJoin(make_df(spark, RAW_ORDERS.ddl, ORDERS[:1]))
    orders = orders.withColumn("customer_id", F.expr("'K' || nullif(id, 5)"))
    lake.append_batch(RAW_ORDERS, orders, 1)
    stored = lake.read(RAW_ORDERS)
    (file,) = stored.inputFiles()
    assert pq.read_metadata(file.removeprefix("file://")).num_row_groups == 3
    filters = (
        "customer_id = 'K200000'",
        "customer_id IS NULL",
        "customer_id IS NOT NULL",
    )
    assert [stored.filter(condition).count() for condition in filters] == [
        1,
        1,
        299_999,
    ]
