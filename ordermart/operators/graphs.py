"""Connected components and tree rollups in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage, so executor loss recomputes only part of one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import left_join_lookup
from ordermart.sources.storage import snapshot_with_counts

# With a few numeric columns, this many rows take a few megabytes and are safe to broadcast.
BROADCAST_ROWS = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` linked by edges (`a`, `b`) with the minimum node of its `component`.

    Alternates the large-star and small-star operations until the edges converge to stars. See
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    links = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    unchanged_steps = 0
    steps = [_large_star, _small_star]
    while unchanged_steps < len(steps):
        links, counts = snapshot_with_counts(steps[0](links), moved="moved")
        unchanged_steps = 0 if counts["moved"] else unchanged_steps + 1
        steps.reverse()
    return links.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    ).distinct()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.expr("min(low) AS least"))


def _large_star(links: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
    return left_join_lookup(links, min_neighbours, "low").selectExpr(
        "high", "nvl(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    return (
        left_join_lookup(links, _min_neighbours(links), "high")
        .groupBy(F.expr("IF(low = least, high, low) AS high"), F.expr("least AS low"))
        .agg(F.expr("any(low != least) AS moved"))
    )


def roll_up_trees(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Resolve the (`node`, `parent`) hierarchy and sum `weights` over each node's subtree.

    Adds the tree's root as `top`, the node's `depth`, and `detached`, which is true if the root
    references a missing parent. Nodes in or below a cycle are excluded.

    Uses pointer jumping: after iteration k, `parent` is the ancestor 2**k levels up, if any, and
    the weights cover descendants fewer than 2**k levels down. Ancestor lists are never built.
    """
    initial_state = nodes.selectExpr(
        "node", "parent", "node AS top", "0 AS depth", "false AS detached", *weights
    )
    state, counts = snapshot_with_counts(initial_state, climbing="parent IS NOT NULL")
    prev_active_count, finalized_dfs = None, []
    # Every acyclic path resolves a node per iteration, so a stalled count means only cycles remain.
    while counts["climbing"] not in (0, prev_active_count):
        prev_active_count = counts["climbing"]
        next_state = _pointer_jump(
            state, weights, few_climb=prev_active_count <= BROADCAST_ROWS
        )
        state, counts = snapshot_with_counts(next_state, climbing="parent IS NOT NULL")
        # A node is final once its root is resolved and no descendant contributed in this iteration.
        finalized_dfs.append(
            state.filter("parent IS NULL AND NOT reached").drop("reached")
        )
        state = state.filter("parent IS NOT NULL OR reached").drop("reached")
    return reduce(DataFrame.union, finalized_dfs, state.filter("parent IS NULL")).drop(
        "parent"
    )


def _pointer_jump(
    state: DataFrame, weights: Sequence[str], few_climb: bool
) -> DataFrame:
    contributions = (
        state.filter("parent IS NOT NULL")
        .groupBy(F.expr("parent AS node"))
        .agg(
            F.expr("count(*) AS arrivals"),
            *(F.expr(f"sum({w}) AS {w}_below") for w in weights),
        )
    )
    ancestor_exprs = [
        "node AS parent",
        "struct(state.parent, top, depth, detached) AS above",
    ]
    if few_climb:
        # Both broadcasts are bounded by the number of active nodes (those with a non-null parent).
        contributions = F.broadcast(contributions)
        ancestors = (
            state.join(contributions, "node", "semi")
            .alias("state")
            .selectExpr(*ancestor_exprs)
        )
        joined = state.join(F.broadcast(ancestors), "parent", "left")
    else:
        joined = left_join_lookup(
            state, state.alias("state").selectExpr(*ancestor_exprs), "parent"
        )
    return joined.join(contributions, "node", "left").selectExpr(
        "node",
        "above.parent AS parent",
        "nvl(above.top, top) AS top",
        "depth + nvl(above.depth + 1, 0) AS depth",
        "nvl(above.detached, detached OR parent IS NOT NULL) AS detached",
        *(f"{weight} + nvl({weight}_below, 0) AS {weight}" for weight in weights),
        "arrivals IS NOT NULL AS reached",
    )
