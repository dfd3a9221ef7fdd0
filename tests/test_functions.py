from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.functions import money
from ordermart.functions.cleaning import standardize_country
from ordermart.functions.dates import parse_date_multi, quarter_months
from ordermart.functions.text import sql_literal
from tests.support import assert_rows_equal, make_df, collect_rows

amounts = st.one_of(
    st.integers(1, 10**9).map(lambda n: n / 1000),
    st.integers(1, 400).map(lambda n: n / 200),
    st.floats(0.01, 1e13),
)


def round_half_up(value: Fraction) -> float:
    return int(value * 100 + Fraction(1, 2)) / 100


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(amounts, min_size=1, max_size=8), min_size=40, max_size=60))
def test_money_aggregates_are_exact_regardless_of_partitioning(spark, groups):
    rows = [
        (key, i % 3, a) for key, group in enumerate(groups) for i, a in enumerate(group)
    ]
    df = make_df(spark, "key int, part int, amount double", rows).repartition(5)
    sums = [sum(Fraction(repr(amount)) for amount in group) for group in groups]

    totals = df.groupBy("key").agg(
        money.exact_total("amount"),
        money.rounded_total("amount"),
        money.total_per("amount", "count(*)"),
    )
    expected = [
        (k, float(s), round_half_up(s), round_half_up(s / len(groups[k])))
        for k, s in enumerate(sums)
    ]
    assert_rows_equal(totals, expected)

    subtotals = df.groupBy("key", "part").agg(money.subtotal("amount").alias("s"))
    merged = subtotals.groupBy("key").agg(money.merge_subtotals("s").alias("s"))
    merged_totals = merged.select(
        "key", money.subtotal_value("s"), money.rounded_subtotal_value("s")
    )
    assert_rows_equal(merged_totals, [row[:3] for row in expected])


@pytest.mark.parametrize(
    "amount, count, average",
    [
        (20.01, 2, 10.01),
        (1.005, 1, 1.01),
        (0.009999999999999998, 2, 0.0),
        (9.0, 0, None),
    ],
)
def test_average_rounds_half_up_once(spark, amount, count, average):
    df = make_df(spark, "amount double, n bigint", [(amount, count)])
    assert collect_rows(df.select(money.rounded_ratio("amount", "n"))) == [(average,)]


@pytest.mark.parametrize("amount, n", [(1e300, 2), (9e18, 20), (9e10, 20_000)])
def test_very_large_totals_do_not_overflow(spark, amount, n):
    df = spark.range(n).selectExpr(f"{amount}D AS amount")
    totals = df.agg(money.exact_total("amount"), money.total_per("amount", "count(*)"))
    assert collect_rows(totals) == [(amount * n, amount)]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_total_is_exact_beyond_cent_precision_of_double(spark, partitions):
    df = spark.range(20_000, numPartitions=partitions).selectExpr(
        "50000000000.01D AS amount"
    )
    average = money.total_per("amount", "count(*)")
    totals = df.agg(money.exact_total("amount"), money.rounded_total("amount"), average)
    assert collect_rows(totals) == [
        (1000000000000200.0, 1000000000000200.0, 50000000000.01)
    ]


@pytest.mark.parametrize("amount", [1e-20, 0.0012345678901234567, None])
def test_single_row_total_equals_its_amount(spark, amount):
    df = make_df(spark, "amount double", [(amount,)])
    totals = df.agg(money.exact_total("amount"), money.rounded_total("amount"))
    assert collect_rows(totals) == [(amount, amount and 0.0)]


def test_date_parsing_requires_full_format_match_and_valid_date(spark):
    cases = {
        "0001-01-01": date(1, 1, 1),
        "2024/02/29": date(2024, 2, 29),
        "99991231": date(9999, 12, 31),
        **dict.fromkeys(
            ["20250229", "00000101", "2025-01/05", "2025-01-05 ", "+2025-01-05", None]
        ),
    }
    df = make_df(spark, "text string", [(text,) for text in cases])
    assert_rows_equal(df.select("text", parse_date_multi("text")), cases.items())


def test_supports_custom_date_formats_and_country_aliases(spark):
    df = make_df(spark, "day string, country string", [("05.01.2025", "CÔTE D'IVOIRE")])
    aliases = {"Côte d'Ivoire": ["côte d'ivoire", "ci"]}
    parsed_date = parse_date_multi("day", ["dd.MM.yyyy"])
    cleaned = df.select(parsed_date, standardize_country("country", aliases))
    assert collect_rows(cleaned) == [(date(2025, 1, 5), "Côte d'Ivoire")]


def test_quarter_months():
    assert quarter_months(2025, 4) == ["2025-10", "2025-11", "2025-12"]
    with pytest.raises(ValueError):
        quarter_months(2025, 5)


@pytest.mark.parametrize("text", ["it's", "\\'", "a\nb", "${spark.app.name}", "%_\\%"])
def test_sql_literal_round_trips(spark, text):
    assert spark.sql(f"SELECT {sql_literal(text)}").first()[0] == text
