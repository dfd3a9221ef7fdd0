"""Test that banded ranking of overlapping selections matches a window rank over the joined rows."""

from ordermart.operators.shared_ranks import join_and_rank_selections
from tests.support import assert_rows_equal, get_executed_plan, collect_rows


def test_ranks_across_bands_without_shuffling_joined_rows(no_broadcast):
    candidates_df = no_broadcast.range(9000).selectExpr(
        "id",
        "id % 3 AS key",
        "nullif(id % 5, 0) AS kind",
        "IF(id < 6e3, 9D, id % 700) AS amount",
    )
    selections_df = no_broadcast.range(60).selectExpr(
        "id div 2 AS selection", "id % 3 AS key"
    )
    predicate = "kind IS DISTINCT FROM selection"
    columns = ["selection", "id"]
    rank_expr = "rank() OVER (PARTITION BY selection ORDER BY amount DESC)"
    expected_df = (
        selections_df.join(candidates_df, "key")
        .filter(predicate)
        .selectExpr(*columns, rank_expr)
    )
    with join_and_rank_selections(
        selections_df, candidates_df, "selection", "amount", "kind", predicate
    ) as ranked_df:
        plan = get_executed_plan(ranked_df)
        assert plan.index("Join") < plan.index("Exchange")
        assert_rows_equal(ranked_df.select(*columns, "rank"), collect_rows(expected_df))
