"""Rank many overlapping selections of the same rows without shuffling the join fan-out.

Rows are range-partitioned into bands by amount. Each selection gets a rank offset per band, its
row count in higher bands, so the joined rows are produced, ranked and written in the same task.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import join_copartitioned
from ordermart.operators.sizing import tasks_for_rows
from ordermart.sources.storage import temporary_snapshot

# Band boundaries come from a log-scale histogram, whose bin count does not grow with the row count.
STEPS_PER_UNIT = 4096


@contextmanager
def join_and_rank_selections(
    wanted: DataFrame,
    offered: DataFrame,
    selection: str,
    amount: str,
    variant: str,
    takes: str,
) -> Iterator[DataFrame]:
    """Join on `key` and add each row's `rank` within its `selection`, by descending `amount`.

    Amounts must be non-null and non-negative. Joined pairs are filtered by the SQL predicate
    `takes`, which may reference `wanted` and the `variant` column of `offered`. The result is
    valid only inside the `with` block.
    """
    df = offered.join(wanted.groupBy("key").agg(F.expr("count(*) AS copies")), "key")
    amount_bin = F.expr(f"rint(log1p({amount}) * {STEPS_PER_UNIT})")
    with temporary_snapshot(df) as df:
        df = df.withColumn("step", amount_bin)
        size_aggs = F.expr("sum(copies) AS size"), F.expr("max(copies) AS copies")
        with temporary_snapshot(df.groupBy("step").agg(*size_aggs)) as histogram:
            total_rows = histogram.selectExpr("nvl(sum(size), 0)").first()[0]
            n_tasks = tasks_for_rows(df.sparkSession, total_rows)
            df = df.join(
                F.broadcast(_assign_bands(histogram, total_rows // n_tasks + 1)), "step"
            )
            df = df.withColumn("source", F.struct("key", variant)).drop("key", variant)

            counts = (
                df.groupBy("source", "band", "lanes").count().select("*", "source.*")
            )
            higher_bands = (
                "ORDER BY band RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            )
            offsets = wanted.join(counts, "key").filter(takes)
            offsets = offsets.selectExpr(
                *wanted.columns,
                "source",
                f"band + pmod(hash({selection}), lanes) AS task",
                f"nvl(sum(count) OVER (PARTITION BY {selection} {higher_bands}), 0) AS ahead",
            )
            replicated = df.withColumn(
                "task", F.expr("explode(sequence(band, band + lanes - 1))")
            )
            pairs = join_copartitioned(
                replicated.repartitionById(n_tasks, "task"), offsets, "source", n_tasks
            )
            local_rank = (
                f"rank() OVER (PARTITION BY {selection}, task ORDER BY {amount} DESC)"
            )
            yield pairs.withColumn("rank", F.expr(f"ahead + {local_rank}"))


def _assign_bands(histogram: DataFrame, band_size: int) -> DataFrame:
    """Assign each histogram bin to a `band` of about `band_size` joined rows, highest first.

    A band skewed by tied amounts has its selections spread over several salt buckets (`lanes`).
    """
    preceding_rows = "sum(size) OVER (ORDER BY step DESC) - size"
    band_window = "OVER (PARTITION BY band)"
    n_salts = f"greatest(least(sum(size) {band_window} div {band_size}, max(copies) {band_window}), 1)"
    banded = histogram.withColumn(
        "band", F.expr(f"int(({preceding_rows}) div {band_size})")
    )
    return banded.selectExpr("step", "band", f"int({n_salts}) AS lanes")
