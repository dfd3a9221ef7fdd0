"""Union DataFrames with different schemas."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def union_numbered_results(
    results: Sequence[DataFrame], index_col: str = "result_no"
) -> DataFrame:
    """Union `results` by column name, tagging each row with its result's 1-based index.

    Missing columns are filled with null. Columns with conflicting types are cast to string unless
    all the types are numeric; Spark would otherwise try to cast a label such as 'ALL' to a
    timestamp and fail.
    """
    types_by_column = defaultdict(set)
    for result in results:
        for field in result.schema:
            is_numeric = isinstance(field.dataType, NumericType)
            types_by_column[field.name].add(
                "number" if is_numeric else field.dataType.simpleString()
            )
    conflicting_cols = {
        name for name, types in types_by_column.items() if len(types) > 1
    }

    numbered = []
    for index, result in enumerate(results, start=1):
        casts = {
            c: result[f"`{c}`"].cast("string")
            for c in result.columns
            if c in conflicting_cols
        }
        numbered.append(
            result.withColumns(casts).select(F.lit(index).alias(index_col), "*")
        )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), numbered
    )
