"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermart.schemas import Table
from ordermart.sources.inputs import create_local_dataframe
from ordermart.sql_checks import build_duckdb_sql


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, StructType.fromDDL(ddl), rows)


def write_table(data_dir: Path, table: Table, rows: Iterable[tuple]) -> None:
    """Write rows as a Parquet input table, with timezone-naive timestamps to match real inputs."""
    ddl = table.ddl.replace("<", "(").replace(">", ")").replace(":", "")
    with duckdb.connect() as conn:
        schema = conn.sql(f"CREATE TABLE t ({ddl}); FROM t").to_arrow_table().schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / f"{table.name}.parquet"
    )


def read_input_records(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps as timezone-naive UTC datetimes."""
    return [
        {
            k: v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for k, v in record.items()
        }
        for record in df.toArrow().to_pylist()
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(record.values()) for record in collect_records(df)]


def run_duckdb_statement(data_dir: str, name: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(build_duckdb_sql(name)).to_arrow_table()


def assert_rows_equal(
    df: DataFrame, expected: Iterable[tuple], inexact: Iterable[str] = ()
) -> None:
    """Assert that rows match in any order, with a numeric tolerance only for `inexact` columns."""
    inexact_indices = {df.columns.index(name) for name in inexact}

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value)
            for i, value in enumerate(row)
            if i not in inexact_indices
        ]

    actual = sorted(collect_rows(df), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        for i, (a, b) in enumerate(zip(actual_row, expected_row, strict=True)):
            is_close = (
                i in inexact_indices
                and None not in (a, b)
                and math.isclose(a, b, abs_tol=1e-9)
            )
            assert (
                a == b or is_close
            ), f"{df.columns[i]} differs:\n{actual_row!r}\n{expected_row!r}"
    assert len(actual) == len(expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute `df` and count the rows written by shuffles whose first partition key is `column`."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        is_matching_exchange = node.simpleString(9).startswith(
            f"Exchange hashpartitioning({column}#"
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_matching_exchange
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())
