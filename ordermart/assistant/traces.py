"""Compute the cost, structure and latency of the assistant's runs from their trace spans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.analytics.sketches import PERCENTILE_ACCURACY
from ordermart.operators.graphs import roll_up_trees
from ordermart.operators.joins import left_join_lookup
from ordermart.schemas import CHAT_MESSAGES, MODEL_RATES, TRACE_SPANS
from ordermart.sources.inputs import read_input

_INPUT_TOKENS = "nvl(token_usage.input_tokens, 0)"
_OUTPUT_TOKENS = "nvl(token_usage.output_tokens, 0)"


def session_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate model calls, tokens and cost per session. Calls without a rate count as unpriced."""
    calls = (
        read_input(spark, data_dir, TRACE_SPANS)
        .filter("span_kind = 'llm'")
        .selectExpr(
            "span_id",
            "message_id",
            "model_name",
            f"{_INPUT_TOKENS} AS input_tokens",
            f"{_OUTPUT_TOKENS} AS output_tokens",
        )
        .distinct()
    )
    per_message = (
        left_join_lookup(calls, read_input(spark, data_dir, MODEL_RATES), "model_name")
        .groupBy("message_id")
        .agg(
            F.expr("count(*) AS n_model_calls"),
            F.expr("sum(input_tokens) AS input_tokens"),
            F.expr("sum(output_tokens) AS output_tokens"),
            F.expr(
                "sum(input_tokens * input_rate + output_tokens * output_rate) / 1e6 AS cost"
            ),
            F.expr("count_if(input_rate IS NULL) AS n_unpriced"),
        )
    )
    sums = [
        F.expr(f"nvl(sum({name}), 0) AS {name}") for name in per_message.columns[1:]
    ]
    return (
        read_input(spark, data_dir, CHAT_MESSAGES)
        .join(per_message, "message_id", "left")
        .groupBy("session_id")
        .agg(F.expr("count(*) AS n_messages"), *sums)
    )


def aggregate_span_trees(spans: DataFrame) -> DataFrame:
    """Return each span's root span and depth, with span and token counts for its subtree."""
    nodes = spans.selectExpr(
        "span_id AS node",
        "parent_span_id AS parent",
        "1L AS subtree_spans",
        f"{_INPUT_TOKENS} + {_OUTPUT_TOKENS} AS subtree_tokens",
    ).distinct()
    trees = roll_up_trees(nodes, ["subtree_spans", "subtree_tokens"])
    return trees.withColumnsRenamed({"node": "span_id", "top": "top_span_id"})


def trace_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `aggregate_span_trees` on all logged spans."""
    return aggregate_span_trees(read_input(spark, data_dir, TRACE_SPANS))


def approx_span_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles by span kind and name, skipping null or negative durations."""
    return (
        read_input(spark, data_dir, TRACE_SPANS)
        .filter("ended_at >= started_at")
        .selectExpr(
            "span_id",
            "span_kind",
            "span_name",
            "error_text IS NOT NULL AS failed",
            "(unix_micros(ended_at) - unix_micros(started_at)) div 1000 AS ms",
        )
        .distinct()
        .groupBy("span_kind", "span_name")
        .agg(
            F.expr("count(*) AS n_spans"),
            F.expr("count_if(failed) AS n_errors"),
            F.expr(
                f"percentile_approx(ms, array(0.5, 0.95, 0.99), {PERCENTILE_ACCURACY}) AS p"
            ),
            F.expr("max(ms) AS max_ms"),
        )
        .selectExpr(
            "span_kind",
            "span_name",
            "n_spans",
            "n_errors",
            "p[0] AS p50_ms",
            "p[1] AS p95_ms",
            "p[2] AS p99_ms",
            "max_ms",
        )
    )
