"""The command line: load deliveries, refresh the tables, and query or export them."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans import refresh
from ordermart.plans.mart import Mart
from ordermart.schemas import PUBLISHED_TABLES
from ordermart.serving import semantic
from ordermart.serving.adhoc import RefusedStatement, run_read_only
from ordermart.serving.free_text import answer_question
from ordermart.serving.summaries import customer_summary, regional_summary
from ordermart.session import build_session
from ordermart.sources import deliveries, exports
from ordermart.sources.inputs import SchemaMismatch
from ordermart.sources.lakehouse import Lakehouse, UncommittedBatchError

FEEDS = {feed.name: feed for feed in (deliveries.CUSTOMER_FEED, deliveries.ORDER_FEED)}
USER_ERRORS = (
    FileExistsError,
    RefusedStatement,
    SchemaMismatch,
    UncommittedBatchError,
    semantic.UndeclaredField,
)


def _load_model(lake: Lakehouse, args: argparse.Namespace) -> semantic.SemanticModel:
    if not args.model:
        return semantic.DEFAULT_MODEL
    return semantic.load_model(semantic.read_model_file(lake.spark, args.model))


def _cmd_ingest(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    feed = FEEDS[args.feed]
    deliveries.ingest_folder(lake, feed, args.folder)
    return deliveries.build_load_report(lake, feed)


def _cmd_refresh(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    refresh.refresh_from(lake, args.data_dir, full=args.full)
    semantic.attach_model(lake, _load_model(lake, args))
    return refresh.reconcile(lake)


def _cmd_customers(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    return customer_summary(Mart.stored(lake), args.id, args.name, args.month)


def _cmd_regions(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    return regional_summary(Mart.stored(lake), args.country, args.month)


def _cmd_metrics(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    filters = {dimension: values for dimension, *values in args.where}
    request = args.table, args.metrics, args.by, filters
    return semantic.query_metrics(Mart.stored(lake), *request, _load_model(lake, args))


def _cmd_dictionary(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    for table in PUBLISHED_TABLES:
        lake.register(table)
    semantic.attach_model(lake, _load_model(lake, args))
    return semantic.describe_published_columns(lake)


def _cmd_check_model(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    return semantic.validate_model(
        semantic.read_model_file(lake.spark, args.file), Mart.stored(lake)
    )


def _cmd_sql(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    return run_read_only(lake.spark, Mart.stored(lake), args.statement, args.values)


def _cmd_ask(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    return answer_question(lake.spark, Mart.stored(lake), args.question)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermart", description=__doc__)
    parser.add_argument(
        "--lake", required=True, help="root folder of the stored tables"
    )
    parser.add_argument(
        "--prefix", default="", help="prefix of the catalog's database names"
    )
    parser.add_argument("--model", metavar="FILE", help="a semantic model of your own")
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    parser.add_argument(
        "--csv", metavar="FOLDER", help="export the whole result as CSV instead"
    )
    parser.add_argument(
        "--json", metavar="FOLDER", help="export the whole result as JSON instead"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    ingest_parser = add_command(
        "ingest", _cmd_ingest, "load the CSV files that are new in a landing folder"
    )
    ingest_parser.add_argument("feed", choices=FEEDS)
    ingest_parser.add_argument("folder")

    refresh_parser = add_command(
        "refresh", _cmd_refresh, "bring the six published tables up to date"
    )
    refresh_parser.add_argument(
        "data_dir", nargs="?", help="raw tables to read besides the ingested rows"
    )
    refresh_parser.add_argument(
        "--full", action="store_true", help="restate all orders from scratch"
    )

    customers_parser = add_command(
        "customers", _cmd_customers, "totals by customer, highest revenue first"
    )
    regions_parser = add_command("regions", _cmd_regions, "totals by country and month")
    customers_parser.add_argument("--id", nargs="+")
    customers_parser.add_argument("--name", nargs="+")
    regions_parser.add_argument("--country", nargs="+")
    for summary_parser in (customers_parser, regions_parser):
        summary_parser.add_argument("--month", nargs="+", metavar="YYYY-MM")

    metrics_parser = add_command(
        "metrics", _cmd_metrics, "declared metrics along declared dimensions"
    )
    metrics_parser.add_argument("table", choices=semantic.SEMANTIC_TABLES)
    metrics_parser.add_argument("metrics", nargs="+")
    metrics_parser.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    metrics_parser.add_argument(
        "--where",
        nargs="+",
        action="append",
        default=[],
        metavar=("DIMENSION", "VALUE"),
    )

    add_command(
        "dictionary",
        _cmd_dictionary,
        "every published column with its type and meaning",
    )
    check_parser = add_command(
        "check-model", _cmd_check_model, "a semantic model against the published tables"
    )
    check_parser.add_argument("file")

    sql_parser = add_command(
        "sql", _cmd_sql, "one read-only statement over the published tables"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "values", nargs="*", help="values for the statement's ? markers"
    )

    add_command(
        "ask", _cmd_ask, "a question in English, Chinese or Japanese"
    ).add_argument("question")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result_df = args.run(Lakehouse(spark, args.lake, args.prefix), args)
        if args.csv:
            exports.write_csv(result_df, args.csv)
        if args.json:
            exports.write_json(result_df, args.json)
    except USER_ERRORS as exc:
        raise SystemExit(f"ordermart: {exc}") from None
    if not (args.csv or args.json):
        result_df.show(args.show, truncate=False)
