"""Test free-text questions against hand-computed answers. Questions and customers are synthetic."""

import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from ordermart.plans.mart import Mart
from ordermart.schemas import CHAT_MESSAGES, DIM_CUSTOMERS, RAW_ORDERS, RAW_PROFILES
from ordermart.serving import free_text
from ordermart.serving.question_intents import INTENTS
from tests.support import collect_records, collect_rows, write_table

LOADED_AT = datetime(2026, 1, 1)
PROFILES = [
    ("C001", "Ann Lee", "ann@x.test", "jp", datetime(2023, 1, 1), LOADED_AT),
    ("C002", "Mi O'Ka", "mi@x.test", "tw", datetime(2023, 1, 1), LOADED_AT),
    ("C003", "硯嵐", "lan@x.test", "us", datetime(2023, 1, 1), LOADED_AT),
    ("C004", "Di Fox", "di@x.test", "us", datetime(2025, 2, 9), LOADED_AT),
    ("C005", "Ed Fox", "ed@x.test", "us", datetime(2025, 3, 9), LOADED_AT),
]
MONTHS = [f"{year}-{month:02d}" for year in (2024, 2025) for month in range(1, 13)]
ORDERS = [
    (f"a{month}", "C001", 10.0, "done", f"{month}-05", LOADED_AT) for month in MONTHS
] + [
    ("b1", "C002", 99.25, "done", "2025-01-07", LOADED_AT),
    ("b2", "C002", 0.25, "open", "2025-03-07", LOADED_AT),
    ("c1", "C003", 2500.0, "done", "2025-01-09", LOADED_AT),
]
ANN = ("C001", None, 12, 120.0)
MI = ("C002", None, 2, 99.5)
LAN = ("C003", None, 1, 2500.0)
TAIWAN_IN_JANUARY = ("Taiwan", "2025-01", 1, 99.25)
TAIWAN_IN_MARCH = ("Taiwan", "2025-03", 1, 0.25)
US_IN_JANUARY = ("United States", "2025-01", 1, 2500.0)


def expected_japan_rows(months: list[str]) -> list[tuple]:
    return [("Japan", month, 1, 10.0) for month in months]


def expected_overall_rows(months: list[str]) -> list[tuple]:
    multi_order_totals = {"2025-01": (3, 2609.25), "2025-03": (2, 10.25)}
    return [
        (None, month, *multi_order_totals.get(month, (1, 10.0))) for month in months
    ]


EXPECTED_ANSWERS = {
    "Which customers spent over 2000 in 2025?": [LAN],
    "Which customers spent over $99.50 in 2025?": [LAN, ANN],
    "Who spent more than $2,000 in Q1 2025?": [LAN],
    "2025年に99.5ドル以上使った顧客は？": [LAN, ANN, MI],
    "What is the AOV for Taiwan in March 2025?": [TAIWAN_IN_MARCH],
    "台湾の客単価、2025年1月分": [TAIWAN_IN_JANUARY],
    "請看台灣 2025 年第一季的客單價": [TAIWAN_IN_JANUARY, TAIWAN_IN_MARCH],
    "AOV for Japan from 2025-01 to 2025-06": expected_japan_rows(MONTHS[12:18]),
    "AOV for Japan between Nov 2024 and February 2025": expected_japan_rows(
        MONTHS[10:14]
    ),
    "Japan's AOV, January to March 2025. Plot it.": expected_japan_rows(MONTHS[12:15]),
    "日本2025年1月到3月的客單價": expected_japan_rows(MONTHS[12:15]),
    "AOV for Japan in Q1 and Q2 2025": expected_japan_rows(MONTHS[12:18]),
    "AOV for Japan in the second quarter of 2024": expected_japan_rows(MONTHS[3:6]),
    "AOV for Japan in 2024 and 2025": expected_japan_rows(MONTHS),
    "AOV excluding Japan in 2025-01": [TAIWAN_IN_JANUARY, US_IN_JANUARY],
    "AOV in the US in 2025-01": [US_IN_JANUARY],
    "SHOW US THE AOV IN TAIWAN, 2025-01": [TAIWAN_IN_JANUARY],
    "How much did Ann Lee spend before 2025-03?": [("C001", None, 14, 140.0)],
    "Ann Lee's spending after 2025-03": [("C001", None, 9, 90.0)],
    "想知道C0012024-07花了多少": [("C001", None, 1, 10.0)],
    "COMPARE MI O'KA WITH 硯嵐 AND C002": [MI, LAN],
    "How much did each customer spend in 2025?": [ANN, MI, LAN],
    "Who were our five biggest buyers in 2025?": [LAN, ANN, MI],
    "2025買最多的2位是誰？": [LAN, ANN],
    "Which customer had the highest spend in 2025-01?": [LAN],
    "Show the two largest orders": [("c1", None, 1, 2500.0), ("b1", None, 1, 99.25)],
    "Find accounts that ordered more than 2 times": [("C001", None, 24, 240.0)],
    "Split orders by status from 2025-03 on": [
        ("done", None, 10, 100.0),
        ("open", None, 1, 0.25),
    ],
    "Who joined after 2025-02 and never bought?": [("ed@x.test", None, 1, None)],
    "Overall revenue since 2024-01": expected_overall_rows(MONTHS),
    "How has overall revenue moved over the last 3 months?": expected_overall_rows(
        MONTHS[-3:]
    ),
}
EXPECTED_REFUSALS = {
    "AOV in Germany in 2025-01": "partly_understood",
    "德國2025-01的客單價": "partly_understood",
    "Compare Ann Lee and Bob Nobody": "partly_understood",
    "Which market has the lowest AOV?": "partly_understood",
    "AOV for Japan last year": "partly_understood",
    "AOV for Japan in March": "partly_understood",
    "AOV for Japan on 2025-01-15": "partly_understood",
    "AOV for Japan in 2025-13": "partly_understood",
    "AOV from November to February 2025": "partly_understood",
    "AOV after 2024-01 and before 2024-06": "partly_understood",
    "AOV in 2025. But not Japan.": "partly_understood",
    "Ann Lee's largest orders": "partly_understood",
    "The largest orders over 500": "partly_understood",
    "Who spent more than usual?": "partly_understood",
    "How much did Nobody Known spend?": "unknown_customer",
    "Thanks, that helps": "not_understood",
    None: "not_understood",
}


def stored_answers(lake) -> dict[str, list[tuple]]:
    rows_by_query = defaultdict(list)
    for query_id, *row in collect_rows(
        lake.read(free_text.ANSWER_ROWS).drop("average", "measure")
    ):
        rows_by_query[query_id].append(tuple(row))
    return rows_by_query


def test_questions_are_answered_correctly_or_refused(spark, lake, tmp_path):
    questions = [*EXPECTED_ANSWERS, *EXPECTED_REFUSALS]
    write_table(tmp_path, RAW_PROFILES, PROFILES)
    write_table(tmp_path, RAW_ORDERS, ORDERS)
    write_table(
        tmp_path,
        CHAT_MESSAGES,
        [(n, None, LOADED_AT, q) for n, q in enumerate(questions)],
    )
    summaries = collect_records(
        free_text.answer_free_text_questions(spark, str(tmp_path), lake)
    )
    rows_by_query = stored_answers(lake)
    actual = {
        questions[s["message_id"]]: (
            Counter(rows_by_query[s["query_id"]]) if s["query_id"] else s["status"]
        )
        for s in summaries
    }
    assert (
        actual
        == {question: Counter(rows) for question, rows in EXPECTED_ANSWERS.items()}
        | EXPECTED_REFUSALS
    )


def test_most_sample_questions_are_answered(spark, sample_dir):
    messages = spark.read.parquet(f"{sample_dir}/chat_messages.parquet")
    customers = Mart.from_raw(spark, sample_dir)[DIM_CUSTOMERS]
    plans = collect_records(free_text.plan_questions(messages, customers))
    assert Counter(plan["status"] for plan in plans)["answered"] > 0.9 * len(plans)
    assert {i.name for i in INTENTS} - {plan["intent"] for plan in plans} == {
        "big_spenders"
    }
