"""Row selection: IN-list filters, deduplication by key and top-N per group."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import MONTH_LABEL

# For literal limits up to this value, Spark applies the window group limit before the shuffle.
WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def as_list(values: Sequence | None) -> list:
    """Convert an optional sequence to a list. Strings are rejected, not split into characters."""
    if isinstance(values, str):
        raise TypeError(f"Expected a list of values, not the text {values!r}")
    return list(values or ())


def filter_in(df: DataFrame, **values_by_column: Sequence | None) -> DataFrame:
    """Keep rows where any of the named columns exactly matches one of its listed values.

    None and empty lists are ignored; if no list remains, all rows are returned.
    """
    condition = None
    for column, values in values_by_column.items():
        if as_list(values):
            match = F.col(column).isin(as_list(values))
            condition = match if condition is None else condition | match
    return df if condition is None else df.filter(condition)


def filter_months(
    df: DataFrame, months: Sequence[str] | None, column: str = "order_month"
) -> DataFrame:
    """Keep rows whose month-start timestamp is in `months` (yyyy-MM), or all if none are given.

    Converts the labels rather than the column to allow predicate pushdown to the Parquet scan.
    A malformed label matches nothing.
    """
    if not as_list(months):
        return df
    valid_months = [month for month in months if re.fullmatch(MONTH_LABEL, month or "")]
    month_starts = [F.expr(f"TIMESTAMP '{month}-01'") for month in valid_months]
    return df.filter(F.col(column).isin(month_starts) if month_starts else F.lit(False))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the entire row with the greatest `order_by` values.

    Nulls sort lowest, and the remaining columns break ties. Partial aggregation reduces each key
    to one row per task before the shuffle.
    """
    sort_cols = [
        *order_by,
        *(c for c in df.columns if c not in keys and c not in order_by),
    ]
    latest = df.groupBy(*keys).agg(
        F.expr(f"max(struct({', '.join(sort_cols)})) AS latest")
    )
    return latest.selectExpr(*(c if c in keys else f"latest.{c}" for c in df.columns))


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows in the given order. Each task emits only its local top `n`."""
    return df.orderBy(*order_by).limit(n)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int | str,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per group, numbered from 1 in `rank_col`. `n` may name a column.

    Only each task's local top `n` per group is merged, so no task has to collect a large group.
    """

    def rank_and_limit(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")

    if isinstance(n, str) or n > WINDOW_GROUP_LIMIT_THRESHOLD:
        df = rank_and_limit(
            df.withColumn("_task", F.spark_partition_id()), *keys, "_task"
        )
    return rank_and_limit(df.drop("_task"), *keys)
