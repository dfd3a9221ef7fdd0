"""Test typed queries, metrics, ad-hoc SQL, exports and the CLI.

All statements and questions, including the adversarial ones, are synthetic test data.
"""

import json
import re

import pytest

from ordermart import cli
from ordermart.plans.mart import Mart
from ordermart.plans.refresh import refresh_from
from ordermart.schemas import (
    FCT_ORDERS,
    PUBLISHED_TABLES,
    RAW_ORDERS,
    RAW_PROFILES,
    SEMANTIC_FIELDS,
    SQL_STATEMENTS,
)
from ordermart.serving import questions, semantic
from ordermart.serving.summaries import customer_summary, regional_summary
from ordermart.sources import exports
from ordermart.sources.lakehouse import Lakehouse
from tests.support import (
    assert_rows_equal,
    make_df,
    read_input_records,
    get_executed_plan,
    collect_records,
    collect_rows,
    run_duckdb_statement,
)


@pytest.fixture(scope="module")
def published(spark, sample_dir) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    refresh_from(lake, sample_dir)
    return lake


@pytest.fixture
def mart(published) -> Mart:
    return Mart.stored(published)


def test_results_follow_documented_sort_order(spark, published, mart):
    amounts = [
        row["total_order_amount"] for row in collect_records(customer_summary(mart))
    ]
    assert amounts == sorted(amounts, reverse=True)
    keys = [
        (row[0] or "", row[1] or "") for row in collect_rows(regional_summary(mart))
    ]
    assert keys == sorted(keys)
    ranks = [
        row[-1]
        for row in collect_rows(questions.month_leaderboard(spark, str(published.root)))
    ]
    assert ranks == sorted(ranks)


def test_empty_filters_are_ignored_and_invalid_values_match_no_rows(mart):
    assert regional_summary(mart, [], []).count() == regional_summary(mart).count()
    assert regional_summary(
        mart, months=["2025-1", "2025-13", "2025-01-01", None]
    ).isEmpty()
    assert regional_summary(mart, ["japan", "x') OR ('1' = '1", None]).isEmpty()
    with pytest.raises(TypeError):
        customer_summary(mart, customer_ids="C001")


def test_filters_are_pushed_down_to_table_scan(mart):
    plan = get_executed_plan(regional_summary(mart, ["Japan"], ["2025-01", "2025-02"]))
    pushed_filters = re.search(r"PushedFilters: \[(.*)", plan)[1]
    assert (
        "EqualTo(country,Japan)" in pushed_filters
        and "In(order_month" in pushed_filters
    )


@pytest.mark.parametrize(
    "request_",
    [
        ("fct_orders", ["amount"]),
        ("sem_regional_monthly_aov", ["avg_order_value"]),
        ("sem_regional_monthly_aov", ["aov"], ["customer_id"]),
        ("sem_regional_monthly_aov", ["aov"], [], {"aov": ["1"]}),
    ],
)
def test_undeclared_tables_and_fields_are_rejected(mart, request_):
    with pytest.raises(semantic.UndeclaredField):
        semantic.query_metrics(mart, *request_)


def test_data_dictionary(spark, data_dir):
    declared_fields = {
        (field["model_table"], field["field_name"]): field
        for field in read_input_records(data_dir, SEMANTIC_FIELDS)
    }
    expected = []
    for table in PUBLISHED_TABLES:
        for ordinal, column in enumerate(table.ddl.split(", "), start=1):
            name, data_type = column.split()
            field = declared_fields.get((table.name, name), {})
            metadata = map(field.get, ["field_role", "aggregation", "description"])
            expected.append(
                (table.layer, table.name, name, ordinal, data_type, *metadata)
            )
    assert len(expected) == 36
    assert_rows_equal(semantic.data_dictionary(spark, data_dir), expected)


def expected_sql_screening(text):
    sql = re.sub("(?i)^```(sql)?", "", (text or "").strip()).removesuffix("```").strip()
    tokens = re.findall(r"\w+", sql.upper())
    forbidden = "DROP DELETE UPDATE INSERT CREATE ALTER TRUNCATE MERGE".split()
    reasons = ["SQL must start with SELECT or WITH"] * (
        not re.match("(?i)select|with", sql)
    )
    reasons += [
        f"Forbidden keyword: {keyword}" for keyword in forbidden if keyword in tokens
    ]
    reasons += ["Multi-statement SQL is not allowed"] * (sql.count(";") > 1)
    return sql, not reasons, next(iter(reasons), ""), tokens


def test_month_filter_prunes_customer_summary_partitions(mart):
    plan = get_executed_plan(customer_summary(mart, months=["2025-03"]))
    assert re.search(r"PartitionFilters: \[[^]]*2025-03-01", plan)


def test_semantic_model_is_validated_against_published_tables(spark, odd_dir, tmp_path):
    countries = run_duckdb_statement(odd_dir, "fct_orders_extended")["country"]
    country_profile = (
        "string",
        countries.null_count,
        len(countries.drop_null().unique()),
    )
    cases = {
        "silver.fct_orders,amount,metric,double,sum": (
            None,
            None,
            None,
            "unknown_table",
        ),
        "fct_orders,Amount,metric,double,sum": (None, None, None, "unknown_column"),
        "fct_orders,amount,measure,string,": ("double", 0, None, "bad_role"),
        "fct_orders_extended,country,dimension,integer,": (
            *country_profile,
            "type_mismatch",
        ),
        "fct_orders_extended,amount,metric,double,": ("double", 0, None, "bad_metric"),
        "dim_customers,email,metric,string,sum": ("string", 0, None, "bad_metric"),
        "sem_regional_monthly_aov,total_order_count,metric,integer,avg": (
            "bigint",
            0,
            None,
            "ok",
        ),
    }
    model_path = tmp_path / "model.csv"
    model_path.write_text(
        ",".join(SEMANTIC_FIELDS.columns) + "".join(f"\n{line}," for line in cases)
    )
    expected = [
        (*line.split(",")[:2], data_type, status, *counts)
        for line, (data_type, *counts, status) in cases.items()
    ]
    assert_rows_equal(
        semantic.semantic_model_check(spark, odd_dir, str(model_path)), expected
    )


def test_exports_write_interoperable_csv_and_json(spark, tmp_path):
    df = make_df(
        spark, "name string, n double", [(' 硯 "q",\\', 0.1), ("", None)]
    ).coalesce(1)
    for _ in range(2):
        exports.write_csv(df, str(tmp_path / "csv"))
        exports.write_json(df, str(tmp_path / "json"))
    (csv_file,), (json_file,) = tmp_path.glob("csv/*.csv"), tmp_path.glob("json/*.json")
    assert csv_file.read_bytes().decode() == '\ufeffname,n\n" 硯 ""q"",\\",0.1\n,\n'
    first, second = json_file.read_text(encoding="utf-8").splitlines()
    assert "硯" in first and json.loads(second) == {"name": "", "n": None}


@pytest.mark.parametrize("name", ["notes.txt", "part-of-another-job.csv"])
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    (tmp_path / name).write_text("keep")
    with pytest.raises(FileExistsError):
        exports.write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / name).exists()


def test_cli_end_to_end_from_ingest_to_query(spark, tmp_path, capsys):
    def run_cli(*args):
        cli.main(["--lake", str(tmp_path / "lake"), "--prefix", "cli_", *args])
        return capsys.readouterr().out.replace(" ", "")

    csv_by_feed = {
        "customers": "C001,Ann Lee,,jp,2025/1/2 3:04",
        "orders": "o1,C001,20.01,,20250105\nbad",
    }
    for feed, text in csv_by_feed.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "1.csv").write_text(f"header\n{text}\n")
        report = run_cli("ingest", feed, str(tmp_path / feed))
    assert "|orders|1|1.csv|1|1|" in report
    assert "|silver|fct_orders|1|1|20.01|" in run_cli("refresh")
    assert "|C001|AnnLee|Japan|ALL|1|20.01|20.01|" in run_cli(
        "customers", "--name", "Ann Lee"
    )
    assert "|Japan|2025-01|1|20.01|20.01|" in run_cli("regions", "--month", "2025-01")
    japan_filter = ["--where", "country", "Japan"]
    assert "|20.01|" in run_cli(
        "metrics", "sem_regional_monthly_aov", "aov", *japan_filter
    )
    assert "|o1|" in run_cli(
        "sql", "SELECT order_id FROM silver.fct_orders WHERE amount > ?", "20"
    )
    assert "|C001|NULL|1|20.01|" in run_cli("ask", "How much did Ann Lee spend?")
    model_path = tmp_path / "model.json"
    declared_field = [
        "sem_regional_monthly_aov",
        "aov",
        "metric",
        "double",
        "sum",
        "Baskets",
    ]
    model_path.write_text(
        json.dumps([dict(zip(SEMANTIC_FIELDS.columns, declared_field))])
    )
    assert "|aov|double|ok|0|NULL|" in run_cli("check-model", str(model_path))
    assert "|metric|sum|Baskets|" in run_cli(
        "--model", str(model_path), "--show", "40", "dictionary"
    )
    with pytest.raises(SystemExit, match="Unknown dimension"):
        run_cli(
            "--model",
            str(model_path),
            "metrics",
            "sem_regional_monthly_aov",
            "aov",
            *japan_filter,
        )
    with pytest.raises(SystemExit, match="Not a published table"):
        run_cli("sql", "SELECT * FROM cli_bronze.raw_order_transactions")
