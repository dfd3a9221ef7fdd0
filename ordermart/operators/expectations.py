"""Named data quality rules for dropping invalid rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    """A rule that a row passes only if the SQL `condition` is true; null is a violation."""

    name: str
    condition: str

    @property
    def violation(self) -> str:
        return f"({self.condition}) IS NOT TRUE"


def expect_or_drop(
    df: DataFrame, rule: Expectation, observation: Observation | str | None = None
) -> DataFrame:
    """Keep the rows that satisfy the rule.

    The `rows_kept` and `rows_dropped` metrics are reported to `observation` in the same pass. For
    a stream, pass a name instead; the metrics then appear under that name in the query progress.
    """
    if observation is not None:
        df = df.observe(
            observation,
            F.expr(f"count_if({rule.condition}) AS rows_kept"),
            F.expr(f"count_if({rule.violation}) AS rows_dropped"),
        )
    return df.filter(rule.condition)
