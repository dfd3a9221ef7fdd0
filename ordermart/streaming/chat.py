"""Streaming jobs that track the assistant's answer latency and chat activity bursts.

A watermarked join or session window would drop late rows and delay the latest results, so both
jobs upsert into their target table instead. Call an `update_` function again to resume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.assistant.messages import with_intents
from ordermart.assistant.reviews import with_verdicts
from ordermart.schemas import ANSWER_REVIEWS, CHAT_MESSAGES, Table
from ordermart.sources.inputs import stream_input
from ordermart.sources.lakehouse import Lakehouse
from ordermart.streaming.loads import stream_in_batches
from ordermart.streaming.runner import upsert_stream

ANSWER_SLA_MINUTES = 10
IDLE_GAP_MINUTES = 30

ANSWER_EVENTS = Table(
    "assistant",
    "answer_time_changes",
    "message_id bigint, in_time boolean, iteration int, latency_ms bigint, sent_at timestamp, "
    "answers array<struct<reviewed_at: timestamp, iteration: int>>",
    "What each batch knows of how soon a message was answered; sent_at may come in another",
)
BURST_CHANGES = Table(
    "assistant",
    "chat_burst_changes",
    "session_id string, started_at timestamp, ended_at timestamp, n_messages bigint, "
    "n_charts bigint, n_reports bigint",
    "Each batch's runs of a session's questions that no long pause interrupts",
)


def update_answer_times(
    lake: Lakehouse, messages: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Match each question to its first complete answer within the SLA, in any arrival order."""
    answers = with_verdicts(reviews).filter("is_complete")
    events = messages.selectExpr("message_id", "sent_at").unionByName(
        answers.selectExpr(
            "message_id", "array(struct(reviewed_at, iteration)) AS answers"
        ),
        allowMissingColumns=True,
    )
    deadline = f"sent_at + INTERVAL {ANSWER_SLA_MINUTES} MINUTES"
    within_sla = f"answer.reviewed_at >= sent_at AND answer.reviewed_at <= {deadline}"
    first_answer = f"array_min(filter(answers, answer -> {within_sla}))"

    def match_answers(df: DataFrame) -> DataFrame:
        # Each message keeps one small entry per complete attempt. Partial aggregation removes
        # duplicates before the shuffle.
        return (
            df.groupBy("message_id")
            .agg(
                F.expr("max(sent_at) AS sent_at"),
                F.expr("array_distinct(flatten(collect_set(answers))) AS answers"),
            )
            .withColumn("winner", F.expr(first_answer))
            .selectExpr(
                "*",
                "winner IS NOT NULL AS in_time",
                "winner.iteration",
                "(unix_micros(winner.reviewed_at) - unix_micros(sent_at)) div 1000 AS latency_ms",
            )
        )

    answer_times = upsert_stream(lake, ANSWER_EVENTS, events, match_answers)
    return answer_times.filter("sent_at IS NOT NULL").drop("sent_at", "answers")


def _aggregate_spans(spans: DataFrame, key: str) -> DataFrame:
    counts = [
        F.expr(f"sum({col}) AS {col}")
        for col in ("n_messages", "n_charts", "n_reports")
    ]
    bounds = [
        F.expr("min(started_at) AS started_at"),
        F.expr("max(ended_at) AS ended_at"),
    ]
    return (
        spans.groupBy("session_id", F.expr(f"{key} AS part"))
        .agg(*bounds, *counts)
        .drop("part")
    )


def update_chat_bursts(lake: Lakehouse, messages: DataFrame) -> DataFrame:
    """Group each session's questions into bursts. A late question can merge two existing bursts."""

    def merge_spans(df: DataFrame) -> DataFrame:
        # Spans starting in the same time bucket, one idle gap wide, always share a burst.
        # Pre-aggregating them bounds a skewed session's row count by its time range.
        buckets = _aggregate_spans(
            df, f"floor(unix_seconds(started_at) / {IDLE_GAP_MINUTES * 60})"
        )
        window_spec = "PARTITION BY session_id ORDER BY started_at, ended_at"
        preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        previous_end = f"max(ended_at) OVER ({window_spec} {preceding_frame})"
        is_new_burst = (
            f"started_at > {previous_end} + INTERVAL {IDLE_GAP_MINUTES} MINUTES"
        )
        spans = buckets.withColumn("after_pause", F.expr(is_new_burst))
        spans = spans.withColumn(
            "burst_no", F.expr(f"count_if(after_pause) OVER ({window_spec})")
        )
        return _aggregate_spans(spans, "burst_no")

    questions = with_intents(messages.filter("session_id IS NOT NULL")).selectExpr(
        "session_id",
        "sent_at AS started_at",
        "sent_at AS ended_at",
        "1 AS n_messages",
        "int(wants_chart) AS n_charts",
        "int(wants_report) AS n_reports",
    )
    return upsert_stream(lake, BURST_CHANGES, questions, merge_spans)


def stream_answer_latency(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return each question's answer latency and whether it met the ten-minute SLA."""
    messages, reviews = (
        stream_input(spark, data_dir, t) for t in (CHAT_MESSAGES, ANSWER_REVIEWS)
    )
    return update_answer_times(lake or Lakehouse.scratch(spark), messages, reviews)


def stream_chat_activity(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Stream all questions and return each session's activity bursts."""
    messages = stream_in_batches(spark, data_dir, CHAT_MESSAGES, n_batches)
    return update_chat_bursts(Lakehouse.scratch(spark), messages)
