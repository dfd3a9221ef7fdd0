"""Joins that handle skewed join keys."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.sizing import fits_broadcast

# A key is hot if it exceeds this fraction of the non-null keys in the first SKEW_SAMPLE_ROWS rows.
HOT_KEY_FRACTION = 0.002
SKEW_SAMPLE_ROWS = 50_000
NUM_SALT_BUCKETS = 256


def hot_keys(rows: DataFrame, key: str) -> list:
    """Return the non-null hot keys in a sample read from the start of each partition."""
    keys = rows.select(key).limit(SKEW_SAMPLE_ROWS).toArrow()[0].drop_null().to_pylist()
    return [
        value
        for value, n in Counter(keys).items()
        if n > max(1, HOT_KEY_FRACTION * len(keys))
    ]


def left_join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str = "spark_partition_id()",
    plain_scan: bool = False,
) -> DataFrame:
    """Left join `facts` to `lookup`, which may have one or a few rows per key.

    Rows with a null or unmatched key get null lookup columns. A small lookup is broadcast.
    Otherwise, fact rows with a hot or null key are salted by the SQL expression `spread_by`, and
    each side is read once. Hot keys missed by sampling fall back to Spark's skew join handling.
    Hot key detection affects only the plan, never the result.

    Set `plain_scan` if `facts` is an unfiltered scan: a single task then fills the sample quickly,
    without opening the other partitions.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, "left")

    sample_source = facts.coalesce(1) if plain_scan else facts
    # A stream cannot be sampled, though its micro-batches inside `foreachBatch` can.
    is_hot = F.col(key).isin([] if facts.isStreaming else hot_keys(sample_source, key))
    salt = F.when(
        is_hot | F.col(key).isNull(),
        F.expr(f"pmod(hash({spread_by}), {NUM_SALT_BUCKETS})"),
    )
    salts = F.sequence(F.lit(0), F.when(is_hot, NUM_SALT_BUCKETS - 1).otherwise(0))
    salted_facts = facts.withColumn("_salt", salt.otherwise(0))
    replicated_lookup = lookup.withColumn("_salt", F.explode(salts))
    return salted_facts.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")


def join_copartitioned(
    left: DataFrame, right: DataFrame, key: str, n_tasks: int
) -> DataFrame:
    """Join on `task` and `key`; `left` must be partitioned by `repartitionById(n_tasks, "task")`.

    The result may be far larger than either input. It preserves the partitioning, so it can be
    grouped or ranked by `task` and additional columns without a shuffle.
    """
    return left.join(
        right.repartitionById(n_tasks, "task").hint("merge"), ["task", key]
    )
