"""Inputs and outputs of each assistant run: intents, prompts, replies and report text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.assistant.reviews import get_first_complete_attempts
from ordermart.assistant.uploads import summarize_uploads
from ordermart.functions.text import (
    truncate_text,
    contains_any,
    detect_language_by_script,
    sql_literal,
    strip_markup,
)
from ordermart.schemas import ANSWER_REVIEWS, CHAT_MESSAGES, TOOL_CALLS
from ordermart.sources.inputs import read_input

# English, Chinese and Japanese keywords that indicate a chart or report request.
CHART_KEYWORDS = (
    *("chart", "graph", "plot", "visual", "visualize"),
    *("趨勢圖", "圖表", "圖"),
    *("グラフ", "可視化", "チャート"),
)
REPORT_KEYWORDS = (
    "report",
    "pdf",
    "export",
    "報告",
    "匯出",
    "レポート",
    "エクスポート",
)

# Template strings for prompts and replies.
FILES_MARKER = "\n\n[Uploaded file content]:\n"
REPLY_FOOTER = "\n\n---\n*%d iteration(s) | %d tool call(s)*"

# Length limits for a report's title (the question) and body (the answer).
MAX_TITLE_CHARS = 70
MAX_BODY_CHARS = 3000


def with_intents(df: DataFrame, text_col: str = "question") -> DataFrame:
    """Add `wants_chart` and `wants_report`. Keywords match as substrings, even within words."""
    return df.withColumns(
        {
            "wants_chart": contains_any(text_col, CHART_KEYWORDS),
            "wants_report": contains_any(text_col, REPORT_KEYWORDS),
        }
    )


def tag_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each question requests a chart or a report."""
    tagged = with_intents(read_input(spark, data_dir, CHAT_MESSAGES))
    return tagged.selectExpr("message_id", "wants_chart", "wants_report")


def build_prompts(messages: DataFrame, summaries: DataFrame) -> DataFrame:
    """Build each prompt from the question followed by its file summaries in attachment order."""
    attachments = summaries.groupBy("message_id").agg(
        F.expr("count(*) AS n_parts"),
        F.expr("count_if(failed) AS n_failed"),
        F.expr(
            r"""array_join(sort_array(collect_list(struct(pos, summary))).summary, '\n\n')
                   AS files"""
        ),
    )
    prompt_sql = f"concat(nvl(question, ''), {sql_literal(FILES_MARKER)}, files)"
    return messages.join(attachments, "message_id", "left").selectExpr(
        "message_id",
        "int(nvl(n_parts, 0)) AS n_parts",
        "int(nvl(n_failed, 0)) AS n_failed",
        f"nvl({prompt_sql}, question) AS prompt",
    )


def assemble_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the assistant's input prompt for every message."""
    return build_prompts(
        read_input(spark, data_dir, CHAT_MESSAGES), summarize_uploads(spark, data_dir)
    )


def report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's title and plain-text final answer, truncated to the report limits."""
    answers = get_first_complete_attempts(
        read_input(spark, data_dir, ANSWER_REVIEWS), "final_answer"
    )
    return (
        read_input(spark, data_dir, CHAT_MESSAGES)
        .select(
            "message_id", truncate_text("question", MAX_TITLE_CHARS, "…").alias("title")
        )
        .join(
            answers.withColumn("plain", strip_markup("final_answer")),
            "message_id",
            "left",
        )
        .select(
            "message_id",
            "title",
            truncate_text("plain", MAX_BODY_CHARS).alias("body"),
            F.expr(f"(length(plain) > {MAX_BODY_CHARS}) IS TRUE AS body_cut"),
        )
    )


def answer_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed runs by question and final answer language, which should match.

    Language detection uses script only, so English text with a Chinese name counts as Chinese.
    """
    questions = read_input(spark, data_dir, CHAT_MESSAGES).select(
        "message_id", detect_language_by_script("question").alias("question_language")
    )
    reviews = read_input(spark, data_dir, ANSWER_REVIEWS)
    reviews = reviews.withColumn("answer_language", detect_language_by_script("answer"))
    return (
        questions.join(
            get_first_complete_attempts(reviews, "answer_language"), "message_id"
        )
        .groupBy("question_language", "answer_language")
        .agg(
            F.expr("count(*) AS n_messages"), F.expr("avg(iteration) AS avg_iterations")
        )
        .withColumn("agrees", F.expr("question_language = answer_language"))
    )


def build_replies(
    messages: DataFrame, summaries: DataFrame, tool_calls: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build each message's reply with its footer, and flag which attachments to include."""
    # Keywords never span prompt parts, so search each part without concatenating them.
    prompt_parts = messages.selectExpr("message_id", "question").union(
        summaries.selectExpr("message_id", "summary")
    )
    intents = (
        with_intents(prompt_parts)
        .groupBy("message_id")
        .agg(
            F.expr("any(wants_chart) AS wants_chart"),
            F.expr("any(wants_report) AS wants_report"),
        )
    )
    call_counts = (
        tool_calls.groupBy("message_id", "iteration")
        .agg(F.expr("int(count(DISTINCT call_no)) AS n"))
        .groupBy("message_id")
        .agg(F.expr("collect_list(struct(iteration, n)) AS attempts"))
    )
    calls_to_completion_sql = """aggregate(
        filter(nvl(attempts, array()), attempt -> attempt.iteration <= iteration),
        0, (n, attempt) -> n + attempt.n)"""
    footer_sql = f"printf({sql_literal(REPLY_FOOTER)}, iteration, n_tool_calls)"
    return (
        messages.select("message_id")
        .join(intents, "message_id", "left")
        .join(call_counts, "message_id", "left")
        .join(
            get_first_complete_attempts(reviews, "final_answer"), "message_id", "left"
        )
        .withColumn("closed", F.expr("iteration IS NOT NULL"))
        .withColumn(
            "n_tool_calls", F.expr(f"IF(closed, {calls_to_completion_sql}, NULL)")
        )
        .selectExpr(
            "message_id",
            "iteration AS iterations",
            "n_tool_calls",
            f"IF(closed, nvl(final_answer, '') || {footer_sql}, NULL) AS reply",
            "closed AND n_tool_calls > 0 AS has_download",
            "closed AND n_tool_calls > 0 AND wants_chart AS has_chart",
            "closed AND wants_report AS has_report",
        )
    )


def message_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all replies from the logs using `build_replies`."""
    return build_replies(
        read_input(spark, data_dir, CHAT_MESSAGES),
        summarize_uploads(spark, data_dir),
        read_input(spark, data_dir, TOOL_CALLS),
        read_input(spark, data_dir, ANSWER_REVIEWS),
    )
