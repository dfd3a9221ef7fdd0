"""Running totals and lag over ordered groups that may be too large for one task.

A window function processes its whole group in one task. Given `block`, a SQL expression that is
non-decreasing in the sort order, these operators instead window over each block and carry one
aggregate per block forward through the group. With `block=None` they use a plain window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_exclusive_running_total(
    df: DataFrame,
    output_col: str,
    value: str,
    keys: Sequence[str],
    order_by: str,
    block: str | None,
) -> DataFrame:
    """Add the sum of `value` over the group's preceding rows, or 0 for the first row."""
    merge_template = "coalesce({inside}, 0) + coalesce({carried}, 0)"
    return _with_preceding_aggregate(
        df, output_col, "sum({})", value, merge_template, keys, order_by, block
    )


def with_previous_value(
    df: DataFrame,
    output_col: str,
    value: str,
    keys: Sequence[str],
    order_by: str,
    block: str | None,
) -> DataFrame:
    """Add `value` from the group's previous row, or null if none. `order_by` must be unique."""
    ordered_value = f"named_struct('place', {order_by}, 'value', {value})"
    merge_template = "coalesce({inside}, {carried}).value"
    return _with_preceding_aggregate(
        df, output_col, "max({})", ordered_value, merge_template, keys, order_by, block
    )


def _preceding_window_sql(keys: Sequence[str], order_by: str) -> str:
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    agg_template: str,
    value: str,
    merge_template: str,
    keys: Sequence[str],
    order_by: str,
    block: str | None,
) -> DataFrame:
    if block is None:
        local_agg = (
            f"{agg_template.format(value)} {_preceding_window_sql(keys, order_by)}"
        )
        return df.withColumn(
            output_col, F.expr(merge_template.format(inside=local_agg, carried="NULL"))
        )

    # Packing the keys and block into one struct makes the join null-safe.
    df = df.withColumn(
        "_block", F.expr(f"struct({', '.join([*keys, f'{block} AS _part'])})")
    )
    block_window = _preceding_window_sql(
        [f"_block.{key}" for key in keys], "_block._part"
    )
    prefix_aggs = (
        df.groupBy("_block")
        .agg(F.expr(f"{agg_template.format(value)} AS _summary"))
        .selectExpr(
            "_block", f"{agg_template.format('_summary')} {block_window} AS _carried"
        )
    )
    local_agg = (
        f"{agg_template.format(value)} {_preceding_window_sql(['_block'], order_by)}"
    )
    return (
        df.join(prefix_aggs, "_block")
        .withColumn(
            output_col,
            F.expr(merge_template.format(inside=local_agg, carried="_carried")),
        )
        .drop("_block", "_carried")
    )
