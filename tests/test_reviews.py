"""Test verdicts, evidence, grounding and replies against brute-force results from the logs."""

import json
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from ordermart.assistant import messages, reviews, uploads
from ordermart.schemas import ANSWER_REVIEWS, CHAT_MESSAGES, TOOL_CALLS
from ordermart.sources.inputs import read_input
from ordermart.streaming import chat
from tests import brute_force
from tests.support import assert_rows_equal, read_input_records, collect_records


def calls_up_to_attempt(calls_by_message, attempt):
    return [
        c
        for c in calls_by_message[attempt["message_id"]]
        if c["iteration"] <= attempt["iteration"]
    ]


def test_resolve_verdicts(spark, data_dir):
    result = reviews.resolve_verdicts(spark, data_dir)
    attempts = brute_force.read_attempts(data_dir)
    assert_rows_equal(
        result, ([attempt[name] for name in result.columns] for attempt in attempts)
    )


def test_review_outcomes_daily(spark, data_dir):
    closing_attempts = brute_force.read_closing_attempts(data_dir)
    attempts_by_day = defaultdict(list)
    for message in read_input_records(data_dir, CHAT_MESSAGES):
        attempts_by_day[message["sent_at"].date()].append(
            closing_attempts.get(message["message_id"])
        )
    expected = []
    for day, attempts in attempts_by_day.items():
        completed = list(filter(None, attempts))
        counts = Counter(
            a["verdict"] == "PASS" if a["parsed"] else None for a in completed
        )
        avg_iterations = (
            sum(a["iteration"] for a in completed) / len(completed)
            if completed
            else None
        )
        outcomes = (
            counts[True],
            counts[None],
            counts[False],
            len(attempts) - len(completed),
        )
        expected.append((day, len(attempts), *outcomes, avg_iterations))
    assert_rows_equal(reviews.review_outcomes_daily(spark, data_dir), expected)


def expected_evidence(data_dir, limit):
    calls_by_message = brute_force.read_calls_by_message(data_dir)
    for attempt in brute_force.read_attempts(data_dir):
        calls = [
            {"tool": c["tool_name"], "args": c["args_json"], "result": c["result_text"]}
            for c in calls_up_to_attempt(calls_by_message, attempt)
        ]
        text = json.dumps(calls, indent=2, ensure_ascii=False)
        is_truncated = len(text) > limit
        evidence = text[:limit] + "\n... (truncated)" * is_truncated
        yield attempt["message_id"], attempt["iteration"], len(calls), len(
            text
        ), is_truncated, evidence


def test_review_payloads(spark, data_dir):
    assert_rows_equal(
        reviews.review_payloads(spark, data_dir), expected_evidence(data_dir, 8000)
    )


@pytest.mark.parametrize("offset", [-1, 0, 1, 2])
def test_evidence_truncation_is_exact_near_call_boundary(spark, odd_dir, offset):
    lengths = Counter(row[3] for row in expected_evidence(odd_dir, 8000) if row[2] == 1)
    limit = lengths.most_common(1)[0][0] - offset
    log_dfs = (
        read_input(spark, odd_dir, table) for table in (ANSWER_REVIEWS, TOOL_CALLS)
    )
    assert_rows_equal(
        reviews.build_evidence(*log_dfs, limit), expected_evidence(odd_dir, limit)
    )


def test_answer_grounding(spark, data_dir):
    calls_by_message = brute_force.read_calls_by_message(data_dir)
    expected = []
    for attempt in brute_force.read_attempts(data_dir):
        values = [
            v
            for c in calls_up_to_attempt(calls_by_message, attempt)
            for r in c["records"]
            for v in r.values()
        ]
        evidence_numbers = {
            Decimal(value.written) for value in values if value.number is not None
        }
        figures = re.findall(r"[0-9][0-9,]*\.[0-9]+", attempt["answer"] or "")
        ungrounded = [
            figure
            for figure in figures
            if Decimal(figure.replace(",", "")) not in evidence_numbers
        ]
        outcome = (
            len(figures),
            len(figures) - len(ungrounded),
            next(iter(ungrounded), None),
            not ungrounded,
        )
        expected.append((attempt["message_id"], attempt["iteration"], *outcome))
    assert_rows_equal(reviews.answer_grounding(spark, data_dir), expected)


def test_report_text(spark, data_dir):
    closing_attempts = brute_force.read_closing_attempts(data_dir)
    expected = []
    for message in read_input_records(data_dir, CHAT_MESSAGES):
        title = message["question"]
        title = title and title[:70] + "…" * (len(title) > 70)
        body = closing_attempts.get(message["message_id"], {}).get("final_answer")
        body = body and re.sub("[*`]", "", body)
        is_truncated = len(body or "") > 3000
        expected.append(
            (message["message_id"], title, body and body[:3000], is_truncated)
        )
    assert_rows_equal(messages.report_text(spark, data_dir), expected)


def test_answer_languages(spark, data_dir):
    def detect_language(text):
        char_names = " ".join(
            unicodedata.name(c) for c in {*(text or "")} if c.isalpha()
        )
        scripts = {"ANA LETTER": "ja", "CJK": "zh", "LATIN": "en"}
        return next(
            (code for script, code in scripts.items() if script in char_names), None
        )

    closing_attempts = brute_force.read_closing_attempts(data_dir)
    iterations_by_pair = defaultdict(list)
    for message in read_input_records(data_dir, CHAT_MESSAGES):
        if attempt := closing_attempts.get(message["message_id"]):
            pair = detect_language(message["question"]), detect_language(
                attempt["answer"]
            )
            iterations_by_pair[pair].append(attempt["iteration"])
    expected = [
        (
            q_lang,
            a_lang,
            len(iterations),
            sum(iterations) / len(iterations),
            q_lang and a_lang and q_lang == a_lang,
        )
        for (q_lang, a_lang), iterations in iterations_by_pair.items()
    ]
    assert_rows_equal(messages.answer_languages(spark, data_dir), expected)


def test_prompts_and_replies(spark, data_dir):
    uploads_by_message = defaultdict(list)
    for upload in sorted(
        collect_records(uploads.summarize_uploads(spark, data_dir)),
        key=lambda u: u["pos"],
    ):
        uploads_by_message[upload["message_id"]].append(upload)
    closing_attempts = brute_force.read_closing_attempts(data_dir)
    calls_by_message = brute_force.read_calls_by_message(data_dir)

    prompts, replies = [], []
    for message in read_input_records(data_dir, CHAT_MESSAGES):
        message_id, prompt = message["message_id"], message["question"]
        if attachments := uploads_by_message[message_id]:
            summaries = "\n\n".join(upload["summary"] for upload in attachments)
            prompt = f"{prompt or ''}\n\n[Uploaded file content]:\n{summaries}"
        prompts.append(
            (
                message_id,
                len(attachments),
                sum(upload["failed"] for upload in attachments),
                prompt,
            )
        )
        if message_id not in closing_attempts:
            replies.append((message_id, None, None, None, False, False, False))
            continue
        attempt = closing_attempts[message_id]
        n_iterations = attempt["iteration"]
        n_calls = len(calls_up_to_attempt(calls_by_message, attempt))
        footer = f"\n\n---\n*{n_iterations} iteration(s) | {n_calls} tool call(s)*"
        reply = (attempt["final_answer"] or "") + footer
        wants_chart, wants_report = (
            any(keyword in (prompt or "").lower() for keyword in keywords)
            for keywords in (messages.CHART_KEYWORDS, messages.REPORT_KEYWORDS)
        )
        replies.append(
            (
                message_id,
                n_iterations,
                n_calls,
                reply,
                n_calls > 0,
                wants_chart and n_calls > 0,
                wants_report,
            )
        )
    assert_rows_equal(messages.assemble_context(spark, data_dir), prompts)
    assert_rows_equal(messages.message_replies(spark, data_dir), replies)


def expected_latencies(data_dir):
    answers = defaultdict(list)
    for attempt in brute_force.read_attempts(data_dir):
        if attempt["is_complete"]:
            answers[attempt["message_id"]].append(attempt)
    for message in read_input_records(data_dir, CHAT_MESSAGES):
        message_id = message["message_id"]
        sent_at = message["sent_at"]
        latencies = [
            (a["reviewed_at"] - sent_at, a["iteration"]) for a in answers[message_id]
        ]
        if in_window := [
            x for x in latencies if timedelta(0) <= x[0] <= timedelta(minutes=10)
        ]:
            yield message_id, True, min(in_window)[1], min(in_window)[0] // timedelta(
                milliseconds=1
            )
        else:
            yield message_id, False, None, None


def test_stream_answer_latency(spark, data_dir):
    assert_rows_equal(
        chat.stream_answer_latency(spark, data_dir), expected_latencies(data_dir)
    )


@pytest.mark.parametrize("step", [1, -1], ids=["questions first", "answers first"])
def test_answer_latency_is_independent_of_stream_arrival_order(
    spark, odd_dir, lake, step
):
    log_tables = [CHAT_MESSAGES, ANSWER_REVIEWS]
    for table in log_tables[::step]:
        lake.append_batch(table, read_input(spark, odd_dir, table), 0)
        latency_df = chat.update_answer_times(lake, *map(lake.read_stream, log_tables))
    assert_rows_equal(latency_df, expected_latencies(odd_dir))
