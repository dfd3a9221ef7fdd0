"""Compute verdicts, evidence, grounding and run outcomes from the assistant's answer reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.assistant.results import call_block_sql, decode_calls
from ordermart.functions import cells
from ordermart.functions.strict_json import get_entry, parse_object_entries
from ordermart.functions.text import json_string, sql_literal
from ordermart.operators.ordered import with_exclusive_running_total
from ordermart.operators.sizing import repartition_scan
from ordermart.schemas import ANSWER_REVIEWS, CHAT_MESSAGES, TOOL_CALLS
from ordermart.sources.inputs import read_input

# An answer is accepted on a PASS verdict, or regardless of verdict once MAX_ATTEMPTS is reached.
PASS = "PASS"
MAX_ATTEMPTS = 3

# Maximum evidence length per answer, and the suffix appended when it is truncated.
MAX_EVIDENCE_CHARS = 8000
TRUNCATION_SUFFIX = "\n... (truncated)"

_ATTEMPT_KEYS = ["message_id", "iteration"]


def with_verdicts(reviews: DataFrame) -> DataFrame:
    """Add `parsed`, `verdict`, `is_complete`, `final_answer` and `feedback` to each review.

    The verdict is parsed from the JSON between the response's first `{` and last `}`. It defaults
    to `PASS` if the response is unparseable (`parsed` is false) or has no verdict key.
    """
    json_text = r"regexp_extract(response, r'(?s)\A[^{]*+(\{.*\})', 1)"
    return (
        # The one-element explode makes Spark parse once, rather than once for each later use.
        reviews.withColumn(
            "entries", F.explode(F.array(parse_object_entries(json_text)))
        )
        .withColumns(
            {key: get_entry("entries", key) for key in ("verdict", "feedback")}
        )
        .withColumn("verdict", F.expr(f"IF(verdict IS NULL, '{PASS}', verdict.value)"))
        .withColumn(
            "is_complete",
            F.expr(f"verdict <=> '{PASS}' OR iteration >= {MAX_ATTEMPTS}"),
        )
        .selectExpr(
            *reviews.columns,
            "entries IS NOT NULL AS parsed",
            "verdict",
            "is_complete",
            "IF(is_complete, answer, '') AS final_answer",
            "IF(is_complete OR feedback IS NULL, '', feedback.value) AS feedback",
        )
    )


def get_first_complete_attempts(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return `iteration` and the given columns for each message's first complete attempt."""
    return (
        with_verdicts(repartition_scan(reviews))
        .filter("is_complete")
        .groupBy("message_id")
        .agg(F.expr(f"min(struct({', '.join(['iteration', *columns])})) AS closing"))
        .selectExpr("message_id", "closing.*")
    )


def resolve_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each attempt's answer is final or must be retried with feedback."""
    reviews = read_input(spark, data_dir, ANSWER_REVIEWS).drop("reviewed_at")
    return with_verdicts(reviews.dropDuplicates(_ATTEMPT_KEYS)).drop(
        "answer", "response"
    )


def review_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily runs by outcome: passed, unparseable review, attempt limit reached or unfinished."""
    final_attempts = get_first_complete_attempts(
        read_input(spark, data_dir, ANSWER_REVIEWS), "parsed", "verdict"
    )
    return (
        read_input(spark, data_dir, CHAT_MESSAGES)
        .join(final_attempts, "message_id", "left")
        .groupBy(F.expr("to_date(sent_at) AS sent_date"))
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr(f"count_if(parsed AND verdict <=> '{PASS}') AS n_passed"),
            F.expr("count_if(NOT parsed) AS n_default"),
            F.expr(f"count_if(parsed AND NOT verdict <=> '{PASS}') AS n_forced"),
            F.expr("count_if(iteration IS NULL) AS n_unfinished"),
            F.expr("avg(iteration) AS avg_iterations"),
        )
    )


def build_evidence(
    reviews: DataFrame, tool_calls: DataFrame, max_chars: int = MAX_EVIDENCE_CHARS
) -> DataFrame:
    """Format the run's tool calls through each attempt as indented JSON, truncated to `max_chars`.

    Every call counts towards the full length, but only text that can fit the limit is collected.
    """
    template = sql_literal(
        '  {\n    "tool": %s,\n    "args": %s,\n    "result": %s\n  }'
    )
    call_columns = ["tool_name", "args_json", "result_text"]
    calls = (
        tool_calls.selectExpr(*_ATTEMPT_KEYS, "call_no", *call_columns)
        .dropDuplicates(["message_id", "call_no"])
        .withColumn(
            "text",
            F.expr(f"printf({template}, {', '.join(map(json_string, call_columns))})"),
        )
        .withColumns(
            {
                "size": F.expr("length(text) + 2L"),
                "text": F.expr(f"left(text, {max_chars})"),
            }
        )
    )
    visible_text = f"left(text, int({max_chars} - start)) AS text"
    visible_call = f"IF(start < {max_chars}, struct(call_no, {visible_text}), NULL)"
    per_attempt = (
        with_exclusive_running_total(
            calls, "start", "size", _ATTEMPT_KEYS, "call_no", call_block_sql(tool_calls)
        )
        .groupBy(*_ATTEMPT_KEYS)
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("sum(size) AS size"),
            F.expr(f"collect_list({visible_call}) AS visible"),
        )
    )
    attempts = reviews.selectExpr(*_ATTEMPT_KEYS).distinct()
    cumulative_window = "OVER (PARTITION BY message_id ORDER BY iteration)"
    evidence_text = r"""'[\n' || array_join(sort_array(visible).text, ',\n')
               || IF(size(visible) < n_calls, ',\n', '\n]')"""
    return (
        attempts.unionByName(per_attempt, allowMissingColumns=True)
        .selectExpr(
            *_ATTEMPT_KEYS,
            "calls IS NULL AS is_attempt",
            f"int(nvl(sum(calls) {cumulative_window}, 0)) AS n_calls",
            f"nvl(sum(size) {cumulative_window}, 0) + 2 AS full_length",
            f"flatten(collect_list(visible) {cumulative_window}) AS visible",
        )
        .filter("is_attempt")
        .withColumn("truncated", F.expr(f"full_length > {max_chars}"))
        .withColumn("text", F.expr(evidence_text))
        .selectExpr(
            *_ATTEMPT_KEYS,
            "n_calls",
            "full_length",
            "truncated",
            f"""CASE WHEN truncated THEN left(text, {max_chars}) || {sql_literal(TRUNCATION_SUFFIX)}
                     WHEN n_calls = 0 THEN '[]' ELSE text END AS evidence""",
        )
    )


def review_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_evidence` on all logged attempts."""
    reviews = read_input(spark, data_dir, ANSWER_REVIEWS)
    return build_evidence(reviews, read_input(spark, data_dir, TOOL_CALLS))


def _numeric_join_keys(number: str) -> list[str]:
    """Return two join key expressions that match numbers exactly, even beyond double precision."""
    mantissa = f"substring_index(replace({number}, 'E', 'e'), 'e', 1)"
    digits = f"trim(BOTH '-0' FROM replace({mantissa}, '.'))"
    return [f"double({number}) AS value", f"{digits} AS digits"]


def compute_grounding(reviews: DataFrame, tool_calls: DataFrame) -> DataFrame:
    """Count the decimal numbers in each attempt's answer that appear in its tool results so far."""
    values = "flatten(transform(records, record -> map_values(record)))"
    numbers = f"filter({values}, cell -> {cells.is_number('cell')})"
    result_numbers = (
        decode_calls(tool_calls, "iteration")
        .selectExpr(*_ATTEMPT_KEYS, f"explode({numbers}) AS number")
        .selectExpr(*_ATTEMPT_KEYS, *_numeric_join_keys("number"))
        .groupBy("message_id", "value", "digits")
        .agg(F.expr("min(iteration) AS known_since"))
    )
    # Match integers too and filter them out afterwards, which keeps the regex search linear.
    answer_decimals = r"""filter(regexp_extract_all(answer, r'\d[\d,]*+(?:\.\d++)?', 0),
                         figure -> contains(figure, '.'))"""
    return (
        reviews.selectExpr(*_ATTEMPT_KEYS, f"{answer_decimals} AS figures")
        .distinct()
        .selectExpr(*_ATTEMPT_KEYS, "posexplode_outer(figures) AS (place, figure)")
        .selectExpr("*", *_numeric_join_keys("replace(figure, ',')"))
        .join(result_numbers, ["message_id", "value", "digits"], "left")
        .withColumn("is_supported", F.expr("(known_since <= iteration) IS TRUE"))
        .groupBy(*_ATTEMPT_KEYS)
        .agg(
            F.expr("int(count(figure)) AS n_figures"),
            F.expr("int(count_if(is_supported)) AS n_supported"),
            F.expr(
                "min_by(figure, place) FILTER (WHERE NOT is_supported) AS first_unsupported"
            ),
        )
        .withColumn("grounded", F.expr("n_figures = n_supported"))
    )


def answer_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_grounding` on all logged attempts."""
    reviews = read_input(spark, data_dir, ANSWER_REVIEWS)
    return compute_grounding(reviews, read_input(spark, data_dir, TOOL_CALLS))
