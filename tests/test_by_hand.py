"""Test jobs on small synthetic inputs against hand-computed results."""

from datetime import date, datetime, timedelta

from ordermart.analytics import trends
from ordermart.plans import backfill, publish, repair
from ordermart.schemas import CHAT_MESSAGES, RAW_ORDERS, RAW_PROFILES
from ordermart.streaming import chat, orders
from tests.support import assert_rows_equal, write_table

EARLY = datetime(2024, 6, 1)
MIDDLE = datetime(2025, 3, 1)
LATE = datetime(2025, 9, 1)
JANUARY = datetime(2024, 1, 1)
FEBRUARY = datetime(2024, 2, 1)
NEXT_JANUARY = datetime(2025, 1, 1)
PROFILES = [
    ("A", "Ann", "a@x.test", "jp", EARLY, EARLY),
    ("B", "Bo", None, "tw", EARLY, EARLY),
]
ORDERS = [
    ("o1", "A", 10.0, "done", "2024-01-30", EARLY),
    ("o2", "A", 20.0, "done", "2024-02-02", EARLY),
    ("o3", "B", 30.0, "open", "2024-01-10", EARLY),
    ("o4", "A", 5.0, "done", "2024-02-02", LATE),
    ("o5", "A", 40.0, "done", "2025-01-15", LATE),
]


def folder(tmp_path, orders=ORDERS, profiles=PROFILES) -> str:
    write_table(tmp_path, RAW_ORDERS, orders)
    write_table(tmp_path, RAW_PROFILES, profiles)
    return str(tmp_path)


def test_regional_growth(spark, tmp_path):
    expected = [
        ("Japan", "2024-01", 10.0, 10.0, None, None, 0.25),
        ("Taiwan", "2024-01", 30.0, 30.0, None, None, 0.75),
        ("Japan", "2024-02", 25.0, 12.5, 2.5, None, 1.0),
        ("Japan", "2025-01", 40.0, 40.0, None, 4.0, 1.0),
    ]
    assert_rows_equal(trends.regional_growth(spark, folder(tmp_path)), expected)


def test_cohort_retention(spark, tmp_path):
    expected = [(0, 2, 2, 1.0, 40.0), (1, 2, 1, 0.5, 25.0), (12, 2, 1, 0.5, 40.0)]
    result = trends.cohort_retention(spark, folder(tmp_path))
    assert_rows_equal(result, [("2024-01", *row) for row in expected])


def test_revenue_cube(spark, tmp_path):
    cube = trends.revenue_cube(spark, folder(tmp_path))
    expected = [
        (7, None, None, None, 5, 2, 105.0, 21.0),
        (6, None, None, "done", 4, 1, 75.0, 18.75),
        (6, None, None, "open", 1, 1, 30.0, 30.0),
        (5, None, "2024-01", None, 2, 2, 40.0, 20.0),
        (5, None, "2024-02", None, 2, 1, 25.0, 12.5),
        (5, None, "2025-01", None, 1, 1, 40.0, 40.0),
    ]
    assert_rows_equal(cube.filter("rolled_up >= 5"), expected)
    assert cube.count() == 6 + 4 + 2 + 2 + 4 + 4


def test_late_order_refresh(spark, tmp_path):
    expected = [
        ("Japan", JANUARY, 1, 10.0, 10.0, 1, 10.0, 10.0, "unchanged"),
        ("Taiwan", JANUARY, 1, 30.0, 30.0, 1, 30.0, 30.0, "unchanged"),
        ("Japan", FEBRUARY, 2, 25.0, 12.5, 1, 20.0, 20.0, "restated"),
        ("Japan", NEXT_JANUARY, 1, 40.0, 40.0, None, None, None, "new"),
    ]
    assert_rows_equal(backfill.late_order_refresh(spark, folder(tmp_path)), expected)


def test_late_profile_repair(spark, tmp_path):
    late_profile_versions = [
        ("A", "", "", "jp", MIDDLE, MIDDLE),
        ("A", "", "", "tw", LATE, LATE),
    ]
    expected = [
        ("Japan", JANUARY, 1, 10.0, 10.0, 1),
        ("Japan", FEBRUARY, 1, 20.0, 20.0, 1),
        (None, JANUARY, 1, 30.0, 30.0, 0),
        ("Taiwan", FEBRUARY, 1, 5.0, 5.0, 0),
        ("Taiwan", NEXT_JANUARY, 1, 40.0, 40.0, 0),
    ]
    result = repair.late_profile_repair(
        spark, folder(tmp_path, profiles=late_profile_versions)
    )
    assert_rows_equal(result, expected)


def test_stream_rolling_regional_aov(spark, tmp_path):
    metrics = [(1, 10.0, 10.0)] * 3 + [(3, 35.0, 11.67)] * 4 + [(2, 25.0, 12.5)] * 3
    expected = [
        ("Japan", date(2024, 1, 24) + timedelta(n), *row)
        for n, row in enumerate(metrics)
    ]
    data_dir = folder(tmp_path, [ORDERS[0], ORDERS[1], ORDERS[3]])
    assert_rows_equal(orders.stream_rolling_regional_aov(spark, data_dir), expected)


def test_stream_chat_activity(spark, tmp_path):
    def to_event_time(minutes: int) -> datetime:
        return LATE + timedelta(minutes=minutes)

    messages = [
        ("s", 0, "a chart"),
        ("s", 60, "a report"),
        ("s", 30, ""),
        ("s", 91, "Plot"),
    ]
    messages += [("t", 30, None), (None, 5, "a chart")]
    rows = [
        (n, session, to_event_time(minutes), text)
        for n, (session, minutes, text) in enumerate(messages)
    ]
    write_table(tmp_path, CHAT_MESSAGES, rows)
    expected = [("s", 0, 60, 3, 1, 1), ("s", 91, 91, 1, 1, 0), ("t", 30, 30, 1, 0, 0)]
    result = chat.stream_chat_activity(spark, str(tmp_path))
    assert_rows_equal(
        result,
        [
            (s, to_event_time(first), to_event_time(last), *counts)
            for s, first, last, *counts in expected
        ],
    )


def test_regional_rounding_does_not_depend_on_broadcast_joins(
    spark, no_broadcast, tmp_path
):
    # The customer's total is stored as the double 1000.005, which the regional aggregation sums.
    rows = [
        ("o", "A", amount, "", "2024-01-01", EARLY)
        for amount in (1000.0, 0.004999999999999999)
    ]
    data_dir = folder(tmp_path, rows)
    for session in (spark, no_broadcast):
        regional = publish.sem_regional_monthly_aov(session, data_dir)
        assert_rows_equal(regional, [("Japan", JANUARY, 2, 1000.01, 500.0)])
