"""Answer free-text questions in batch.

Running each question's SQL separately would scan the tables once per question. Instead, the
distinct questions are joined to the tables, producing the same rows as the individual statements.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.sql_screening import refusal_reason
from ordermart.operators.joins import left_join_lookup, join_copartitioned
from ordermart.operators.selection import top_n_per_group
from ordermart.operators.sizing import repartition_scan, tasks_for_rows, tasks_for_scan
from ordermart.plans.mart import Mart
from ordermart.plans.refresh import refresh_from
from ordermart.schemas import CHAT_MESSAGES, DIM_CUSTOMERS, FCT_ORDERS, Table
from ordermart.serving.adhoc import RefusedStatement, run_read_only
from ordermart.serving.question_intents import (
    CUSTOMER_SOURCE,
    INTENTS,
    QuerySource,
    generated_sql,
    intent_case_sql,
    parse_questions,
)
from ordermart.session import run_concurrently
from ordermart.sources.inputs import create_local_dataframe, read_input
from ordermart.sources.lakehouse import Lakehouse
from ordermart.sources.storage import snapshot

ANSWER_ROWS = Table(
    "assistant",
    "answer_rows",
    "query_id string, label string, period string, n bigint, amount double, average double, "
    "measure double",
    "The whole answer to each distinct free-text question; rows rank by measure",
    sort_by=("query_id",),
)

_SCOPE_COLUMNS = ["intent", "ids", "names", "countries", "excluded", "periods"]
_SCOPE_PREDICATE = """
    (size(periods) = 0 OR exists(periods, p -> cell.month >= p.first AND cell.month <= p.last))
    AND (size(countries) = 0 OR array_contains(countries, cell.country))
    AND array_contains(excluded, cell.country) IS NOT TRUE"""


def plan_questions(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Assign each message a `status`, and generate and screen SQL for the fully parsed ones."""
    parse_error_sql = """CASE WHEN intent IS NULL THEN 'not_understood'
                    WHEN NOT has_subject THEN 'unknown_customer'
                    WHEN size(unused) > 0 THEN 'partly_understood' END"""
    return (
        parse_questions(messages, customers)
        .withColumn("status", F.expr(parse_error_sql))
        .withColumn("generated_sql", F.when(F.col("status").isNull(), generated_sql()))
        .withColumn("reason", refusal_reason("generated_sql"))
        .withColumn(
            "status", F.expr("nvl(status, IF(reason = '', 'answered', 'refused'))")
        )
        .withColumn(
            "query_id", F.expr("IF(status = 'answered', md5(generated_sql), NULL)")
        )
        .withColumn(
            "scope_id", F.expr(f"md5(to_json(struct({', '.join(_SCOPE_COLUMNS)})))")
        )
    )


def answer_question(spark: SparkSession, mart: Mart, question: str) -> DataFrame:
    """Answer a single question, raising `RefusedStatement` if no valid SQL can be generated."""
    message = create_local_dataframe(
        spark, CHAT_MESSAGES.schema, [(0, None, None, question)]
    )
    plan = plan_questions(message, mart[DIM_CUSTOMERS]).first()
    if not plan.query_id:
        unused_suffix = f" ({', '.join(plan.unused)})" if plan.unused else ""
        raise RefusedStatement(
            f"Cannot answer: {plan.status.replace('_', ' ')}{unused_suffix}"
        )
    return run_read_only(spark, mart, plan.generated_sql)


def _aggregate_facts(
    spark: SparkSession, mart: Mart, source: QuerySource, max_top_n: int
) -> DataFrame:
    """Aggregate the source by label and `cell`, a struct of source name, country and month."""
    cell_sql = (
        f"struct('{source.name}' AS source, country, {source.month} AS month) AS cell"
    )
    name_sql = (
        "customer_name"
        if source is CUSTOMER_SOURCE
        else "string(NULL) AS customer_name"
    )
    select_list = f"{cell_sql}, {source.label} AS label, {name_sql}, {source.n} AS n, {source.amount} AS amount"
    facts = run_read_only(spark, mart, f"SELECT {select_list} FROM {source.relation}")
    group_keys = ["cell", "label", "customer_name"]
    if source.largest or source is CUSTOMER_SOURCE:
        # The group keys are nearly unique, so map-side aggregation would only waste memory.
        facts = facts.repartition(tasks_for_scan(mart[FCT_ORDERS]), "cell", "label")
    if source.largest:
        # Safe to prune per cell: a top-N row across any set of cells is also top-N in its own cell.
        facts = facts.dropna(subset="label").groupBy(*group_keys, "n")
        facts = facts.agg(F.expr("round(max(amount), 2) AS amount"))
        facts = top_n_per_group(
            facts, ["cell"], [F.desc("amount"), "label"], max_top_n, "place"
        )
    return facts.groupBy(*group_keys).agg(
        F.expr("sum(n) AS n"),
        money.subtotal("amount").alias("part"),
        F.expr(f"max(IF({source.largest}, amount, NULL)) AS largest"),
    )


def _explode_fact_subjects(facts: DataFrame) -> DataFrame:
    """Explode facts by `subject` join key: the cell, plus the id and name for customer facts."""
    customer_subjects_sql = "array('id ' || label, 'name ' || customer_name)"
    subjects_sql = f"array(to_json(cell)) || IF(cell.source = '{CUSTOMER_SOURCE.name}', {customer_subjects_sql}, array())"
    return facts.withColumn("subject", F.expr(f"explode({subjects_sql})"))


def _explode_scope_subjects(queries: DataFrame, facts: DataFrame) -> DataFrame:
    """Explode scopes by `subject` join key: their customers if any, otherwise matching cells."""
    scopes = queries.groupBy(
        "scope_id", F.expr("top IS NULL AS unranked"), *_SCOPE_COLUMNS
    ).agg(
        F.expr("max(top) AS longest"),
        F.expr("min(above) AS least"),
        F.expr("greatest(count_if(top IS NULL), 1) AS copies"),
    )
    scopes = scopes.withColumn(
        "source", F.expr(intent_case_sql(lambda intent: f"'{intent.source.name}'"))
    )
    cells = facts.selectExpr("cell", "cell.source").distinct()
    cell_scopes = (
        scopes.filter("size(ids) + size(names) = 0")
        .join(cells, "source")
        .filter(_SCOPE_PREDICATE)
    )
    cell_scopes = cell_scopes.withColumn("subject", F.to_json("cell")).drop("cell")
    customer_subjects_sql = (
        "transform(ids, v -> 'id ' || v) || transform(names, v -> 'name ' || v)"
    )
    return cell_scopes.unionByName(
        scopes.withColumn("subject", F.expr(f"explode({customer_subjects_sql})"))
    )


def _estimate_row_count(scope_subjects: DataFrame, facts: DataFrame) -> int:
    """Return the exploded fact count plus an upper bound on the resulting totals and answer rows."""
    fanout = scope_subjects.groupBy("subject").agg(F.expr("sum(copies) AS copies"))
    subject_counts = (
        _explode_fact_subjects(facts)
        .groupBy("subject")
        .count()
        .join(fanout, "subject", "left")
    )
    return subject_counts.selectExpr(
        "nvl(sum(count * (1 + nvl(copies, 0))), 0)"
    ).first()[0]


def _aggregate_scope_totals(scoped_facts: DataFrame) -> DataFrame:
    """Compute totals per scope, label and period from facts joined to scopes on `subject`."""
    period_sql = f"IF({intent_case_sql(lambda intent: intent.by_month)}, cell.month, NULL) AS period"
    return (
        scoped_facts.filter(_SCOPE_PREDICATE)
        # Avoid double counting a customer matched by both id and name: keep only the name match.
        .filter(
            "(startswith(subject, 'id ') AND array_contains(names, customer_name)) IS NOT TRUE"
        )
        .groupBy(
            "task",
            "scope_id",
            "intent",
            "longest",
            "least",
            "label",
            F.expr(period_sql),
        )
        .agg(
            F.expr("IF(count(largest) = 0, sum(n), 1) AS n"),
            money.merge_subtotals("part").alias("part"),
            F.expr("max(largest) AS largest"),
        )
        .filter("nvl(label, period) IS NOT NULL")
        .withColumn(
            "amount", F.coalesce("largest", money.rounded_subtotal_value("part"))
        )
        .withColumn(
            "measure",
            F.expr(intent_case_sql(lambda intent: f"double({intent.measure})")),
        )
    )


def compute_answer_rows(planned_questions: DataFrame, mart: Mart) -> DataFrame:
    """Compute the result rows of each distinct planned statement, keyed by `query_id`.

    Questions that differ only in their top-N limit or threshold share a scope. Its totals are
    filtered by the largest limit or lowest threshold before being joined back to the queries.
    """
    spark = planned_questions.sparkSession
    query_params = planned_questions.select(
        "query_id", "scope_id", "top", "above", *_SCOPE_COLUMNS
    )
    queries = snapshot(query_params.filter("query_id IS NOT NULL").distinct())
    max_top_n = queries.selectExpr("nvl(max(top), 1)").first()[0]
    sources = dict.fromkeys(intent.source for intent in INTENTS)
    facts = [_aggregate_facts(spark, mart, source, max_top_n) for source in sources]
    facts = snapshot(reduce(DataFrame.union, facts))
    scope_subjects = snapshot(_explode_scope_subjects(queries, facts))

    # Partition facts by label and replicate each scope to the partitions that hold its subjects.
    n_partitions = tasks_for_rows(spark, _estimate_row_count(scope_subjects, facts))
    facts = facts.withColumn("task", F.expr(f"pmod(hash(label), {n_partitions})"))
    replicated_scopes = scope_subjects.join(
        _explode_fact_subjects(facts).select("subject", "task").distinct(), "subject"
    )
    partitioned_facts = _explode_fact_subjects(
        facts.repartitionById(n_partitions, "task")
    )

    def compute_totals(condition: str) -> DataFrame:
        return _aggregate_scope_totals(
            join_copartitioned(
                partitioned_facts,
                replicated_scopes.filter(condition),
                "subject",
                n_partitions,
            )
        )

    ranked_queries = queries.filter("top IS NOT NULL")
    unranked_queries = queries.filter("top IS NULL")
    sort_order = [F.desc("measure"), F.desc("period"), "label"]
    ranked_rows = compute_totals("longest IS NOT NULL")
    ranked_rows = top_n_per_group(
        ranked_rows, ["scope_id"], sort_order, max_top_n, "place"
    )
    ranked_rows = (
        ranked_rows.filter("place <= longest")
        .join(ranked_queries, "scope_id")
        .filter("place <= top")
    )
    replicated_queries = unranked_queries.join(
        replicated_scopes.select("scope_id", "task").distinct(), "scope_id"
    )
    unranked_rows = compute_totals("longest IS NULL").filter(
        "least IS NULL OR measure > least"
    )
    unranked_rows = join_copartitioned(
        unranked_rows, replicated_queries, "scope_id", n_partitions
    )
    unranked_rows = unranked_rows.filter("above IS NULL OR measure > above")
    columns = [name for name in ANSWER_ROWS.columns if name != "average"]
    answers = ranked_rows.select(*columns).union(unranked_rows.select(*columns))
    return answers.withColumn("average", money.rounded_ratio("amount", "n"))


def summarize_answers(planned_questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return one row per message with its SQL and its answer's row count, totals and top label."""
    summaries = answers.groupBy("query_id").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(n) AS total_count"),
        money.rounded_total("amount").alias("total_amount"),
        F.expr("min(struct(measure IS NULL, -measure, label)).label AS top_label"),
    )
    return left_join_lookup(planned_questions, summaries, "query_id").selectExpr(
        "message_id",
        "status",
        "intent",
        "nullif(array_join(unused, ' '), '') AS not_understood",
        "generated_sql",
        "query_id",
        "IF(query_id IS NULL, NULL, nvl(n_rows, 0)) AS n_rows",
        "total_count",
        "total_amount",
        "top_label",
    )


def answer_free_text_questions(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Refresh the tables, translate the logged questions to screened SQL, and answer them.

    Full results are written to `ANSWER_ROWS` once per distinct statement. Returns one summary row
    per message, which references those results by `query_id`.
    """
    lake = lake or Lakehouse.scratch(spark)
    messages = repartition_scan(read_input(spark, data_dir, CHAT_MESSAGES))
    planned_questions, _ = run_concurrently(
        spark,
        lambda: snapshot(
            plan_questions(messages, Mart.from_raw(spark, data_dir)[DIM_CUSTOMERS])
        ),
        lambda: refresh_from(lake, data_dir),
    )
    answers = lake.replace(
        ANSWER_ROWS, compute_answer_rows(planned_questions, Mart.stored(lake))
    )
    return summarize_answers(planned_questions, answers)
