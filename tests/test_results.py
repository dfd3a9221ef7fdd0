"""Test flattened tool results, downloads, charts and usage stats against a brute-force reference."""

import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.assistant import charts, results
from ordermart.functions.tool_results import (
    is_standard_error,
    unwrap_result,
    parse_standard_records,
)
from ordermart.sources.payloads import decode_result
from tests import brute_force
from tests.brute_force import MISSING_VALUE
from tests.support import assert_rows_equal, make_df, collect_rows


def first_matching_column(preferred, columns, default=None):
    return next((name for name in preferred.split() if name in columns), default)


def first_numeric_column(columns, records):
    for name in columns:
        non_null = [
            r[name] for r in records if r.get(name, MISSING_VALUE).parsed is not None
        ]
        if non_null and all(value.number is not None for value in non_null):
            return name


def test_flatten_results(spark, data_dir):
    expected = []
    for message_id, calls in brute_force.read_calls_by_message(data_dir).items():
        numbered = enumerate(
            ((c["call_no"], r) for c in calls for r in c["records"]), start=1
        )
        for row_no, (call_no, record) in numbered:
            known_fields = [
                record.get(name, MISSING_VALUE) for name in results.KNOWN_FIELD_PARSERS
            ]
            *texts, count, amount, average, aov = known_fields
            is_bigint = (
                count.number is not None
                and count.number % 1 == 0
                and count.number < 2**63
            )
            expected.append(
                (
                    message_id,
                    call_no,
                    row_no,
                    ",".join(record),
                    *(
                        text.parsed if isinstance(text.parsed, str) else None
                        for text in texts
                    ),
                    count.parsed if is_bigint else None,
                    amount.number,
                    average.number,
                    aov.number,
                )
            )
    assert_rows_equal(results.flatten_results(spark, data_dir), expected)


def test_result_downloads_are_stored_and_retrievable(spark, data_dir, lake):
    def format_csv_line(fields):
        quoted = (
            f'"{t.replace('"', '""')}"' if re.search('[,"\r\n]', t) else t
            for t in fields
        )
        return ",".join(quoted) + "\n"

    expected = []
    for message_id, columns, records in brute_force.read_result_tables(data_dir):
        body = "".join(
            format_csv_line(r.get(name, MISSING_VALUE).text or "" for name in columns)
            for r in records
        )
        text = "\ufeff" + format_csv_line(columns) + body if records else "no data"
        expected.append((message_id, len(records), len(columns), text))
    assert_rows_equal(results.result_downloads(spark, data_dir, lake), expected)

    message_id, *_, text = max(expected, key=lambda download: download[2])
    assert b"".join(results.fetch_download(lake, message_id)) == text.encode()


def test_trend_series(spark, data_dir):
    def parse_month(record):
        text = record.get("order_month", MISSING_VALUE).parsed
        try:
            return datetime.fromisoformat(
                text + "-01" if len(text) == 7 else text
            ).date()
        except (TypeError, ValueError):
            return None

    expected = []
    for message_id, columns, records in brute_force.read_result_tables(data_dir):
        fallback = first_numeric_column(columns, records)
        value_col = first_matching_column(
            "aov avg_order_value total_order_amount", columns, fallback
        )
        series_col = first_matching_column("country customer_name", columns)
        counts = Counter()
        for record in sorted(records, key=lambda r: parse_month(r) or date.max):
            series = record.get(series_col, MISSING_VALUE).text
            if (
                "order_month" in columns
                and value_col
                and (series is not None or not series_col)
            ):
                counts[series] += 1
                point = (
                    parse_month(record),
                    value_col,
                    record.get(value_col, MISSING_VALUE).number,
                )
                expected.append((message_id, series, counts[series], *point))
    assert_rows_equal(charts.trend_series(spark, data_dir), expected)


def test_category_series(spark, data_dir):
    expected = []
    for message_id, columns, records in brute_force.read_result_tables(data_dir):
        if columns and "order_month" not in columns:
            label_col = first_matching_column(
                "country customer_name customer_id", columns, columns[0]
            )
            preferred = "aov avg_order_value total_order_amount total_order_count"
            value_col = first_matching_column(
                preferred, columns, first_numeric_column(columns, records)
            )
            bars = [
                (
                    r.get(label_col, MISSING_VALUE).text,
                    r.get(value_col, MISSING_VALUE).number,
                )
                for r in records
            ]
            for bar_no, bar in enumerate(
                [bar for bar in bars if None not in bar][:15], start=1
            ):
                expected.append(
                    (message_id, bar_no, label_col, bar[0], value_col, bar[1])
                )
    assert_rows_equal(charts.category_series(spark, data_dir), expected)


def test_report_extract(spark, data_dir):
    expected = []
    for message_id, columns, records in brute_force.read_result_tables(data_dir):
        for row_no, record in enumerate(records[:30], start=1):
            for col_no, name in enumerate(columns, start=1):
                text = record.get(name, MISSING_VALUE).text
                expected.append(
                    (message_id, row_no, col_no, name, name[:15], text and text[:15])
                )
    assert_rows_equal(charts.report_extract(spark, data_dir), expected)


def test_tool_usage_daily(spark, data_dir):
    groups = defaultdict(list)
    for message_id, calls in brute_force.read_calls_by_message(data_dir).items():
        seen = set()
        for call in calls:
            request = call["tool_name"], call["args_json"]
            payload = brute_force.parse_strict_json(
                brute_force.extract_payload(call["result_text"])
            )
            is_error = isinstance(payload, dict) and "error" in payload
            metrics = (
                len(call["records"]),
                bool(call["records"]),
                is_error,
                request in seen,
            )
            groups[call["called_at"].date(), call["tool_name"]].append(
                (message_id, *metrics)
            )
            seen.add(request)
    expected = []
    for key, calls in groups.items():
        message_ids, *metrics = zip(*calls)
        expected.append((*key, len(calls), len(set(message_ids)), *map(sum, metrics)))
    assert_rows_equal(results.tool_usage_daily(spark, data_dir), expected)


@pytest.mark.parametrize(
    "text",
    # Synthetic inputs designed to break a parser.
    ["[" * 100_000, "(" * 500, "{[]: 1}", "'\0'", "[{'text': 5}]", "1" * 9999],
    ids=lambda text: text[:13],
)
def test_adversarial_input_returns_no_records(text):
    assert decode_result(text) == ([], False)


def test_lone_surrogate_does_not_fail_the_job(spark):
    call = (1, 1, r'[{"country": "a\ud800"}]')
    calls_df = make_df(
        spark, "message_id bigint, call_no int, result_text string", [call]
    )
    assert collect_rows(results.flatten(calls_df).select("country")) == [("a?",)]


def test_decodes_deeply_nested_values():
    nested_json = "[" * 100_000 + "]" * 100_000
    assert decode_result(f'[{{"a": {nested_json}}}]') == (
        [{b"a": nested_json.encode()}],
        False,
    )


@pytest.mark.parametrize("value", ["NaN", "-Infinity", "[NaN]", '[], "b": NaN', "-[]"])
def test_invalid_json_returns_no_records(value):
    assert decode_result(f'[{{"a": {value}}}]') == ([], False)


def test_standard_results_are_parsed_natively_in_spark(spark, sample_dir):
    calls_df = spark.read.parquet(f"{sample_dir}/tool_calls.parquet")
    calls_df = calls_df.withColumn("json", unwrap_result("result_text"))
    standard_df = calls_df.filter(
        parse_standard_records("json").isNotNull() | is_standard_error("json")
    )
    decodable_count = sum(
        any(decode_result(text))
        for (text,) in collect_rows(calls_df.select("result_text"))
    )
    assert standard_df.filter("json != '[]'").count() > 0.95 * decodable_count


flat_text = st.text("a5:,\"'\\{}[] \n日", max_size=6) | st.sampled_from(
    [": null", '": 5', "text"]
)
flat_records = st.lists(
    st.dictionaries(
        flat_text, flat_text | st.none() | st.integers() | st.floats(), max_size=3
    ),
    max_size=2,
)


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(st.lists(flat_records, min_size=60, max_size=80))
def test_spark_and_python_decoders_match(spark, payloads):
    texts = [
        json.dumps(variant, ensure_ascii=False)
        for p in payloads
        for variant in (p, {"data": p})
    ]
    texts += [repr([{"type": "text", "text": text, "id": "b"}]) for text in texts]
    ddl = "message_id bigint, call_no int, result_text string"
    calls_df = make_df(spark, ddl, [(n, 1, text) for n, text in enumerate(texts)])
    for n, _, records, _ in collect_rows(results.decode_calls(calls_df)):
        as_bytes = [
            [(k.encode(), v and v.encode()) for k, v in record] for record in records
        ]
        assert as_bytes == [
            list(record.items()) for record in decode_result(texts[n])[0]
        ]
