"""Exact Jaccard similarity self-join on word shingles, implemented as a metric-space join.

Pivots partition a region of documents into Voronoi cells, and documents within a window around a
cell boundary are replicated. Cells are joined recursively: across Spark tasks while they are large,
then within a single task. A cell's home members are those assigned to it rather than replicated.

Pivots cannot separate unrelated documents, because their pairwise distances are all close to 1 and
they fall in every window. The join therefore starts from the independent regions produced by
`shingles.assign_initial_regions`, which cannot have links between them.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.shingles import (
    assign_set_representatives,
    assign_initial_regions,
    find_candidate_sets,
    build_shingle_profiles,
    row_key,
)
from ordermart.llm.voronoi import (
    NUM_PIVOTS,
    LinkRule,
    SetCollection,
    self_join_region,
    links_to_table,
    split,
)
from ordermart.llm.workspace import Workspace, broadcast_if_small
from ordermart.operators.graphs import connected_components
from ordermart.operators.joins import left_join_lookup
from ordermart.operators.selection import top_n_per_group
from ordermart.sources.storage import snapshot

# Stop splitting a cell that retains more than this fraction of its parent's home shingles.
SPLIT_PROGRESS_THRESHOLD = 0.75
_LINKS_DDL = "a long, b long, similarity double"


@dataclass(frozen=True)
class SimilarDocuments:
    """The result of `jaccard_join`.

    `documents` has one row per input row: `doc_id`, `n_shingles`, `representative_id` (the smallest
    id with the same shingle set), `component_id` (the smallest id in the connected component) and
    `row_key`. `links` holds the edges between representatives: `doc_id`, `other_id`, `similarity`.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    all_links: bool = False,
    task_shingles: int = 1_000_000,
) -> SimilarDocuments:
    """Link (`doc_id`, `text`) rows whose shingle sets meet the Jaccard `similarity` threshold.

    Text is split on ASCII whitespace, and A-Z are lowercased. A text with fewer than
    `shingle_words` words forms one shingle. Shingles are compared by 64-bit hash. Connected
    components are always complete. With `all_links`, `links` contains every matching pair; without
    it, a dense cluster takes linear rather than quadratic time and gets only enough links to
    connect it. Each task holds about twice `task_shingles` shingles.

    Null or blank texts have no shingles and never match. The threshold is inclusive. Duplicate rows
    each get an output row. Links are between ids, so an id with several texts gets the links of
    every set it represents. Rows with a null id are dropped. Other columns are ignored, and empty
    input returns no rows.
    """
    rule = LinkRule(Fraction(similarity).limit_denominator(10_000), all_links)
    if not 0 < rule.similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "Expected 0 < similarity <= 1 and at least one word per shingle"
        )
    docs = docs.filter("doc_id IS NOT NULL")
    with Workspace(docs.sparkSession, "jaccard_join") as workspace:
        profiles = workspace.save(
            "profiles", build_shingle_profiles(docs, shingle_words, rule.similarity)
        )
        rows = workspace.save("rows", assign_set_representatives(profiles, workspace))
        sets = find_candidate_sets(
            docs, profiles, rows, shingle_words, rule.similarity, workspace
        )
        workspace.release("profiles")
        members = workspace.save(
            "regions", assign_initial_regions(sets, rule.similarity, workspace)
        )
        set_links = _join_regions(members, sets, rule, task_shingles, workspace)
        links = snapshot(_to_document_links(set_links, rows))
        return SimilarDocuments(
            snapshot(_with_components(rows, links, workspace)), links
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id per `jaccard_join` component.

    Rows with a null id or no words never match and are always kept.
    """
    clustered = jaccard_join(docs, **options).documents.filter("n_shingles > 0")
    canonical = clustered.groupBy("component_id").agg(F.expr("min(row_key) AS row_key"))
    key_status = clustered.groupBy("row_key").count().join(canonical, "row_key", "left")
    key_status = key_status.selectExpr(
        "row_key", "component_id IS NOT NULL AS chosen", "count"
    )
    duplicate_keys = snapshot(
        key_status.filter("NOT chosen OR count > 1").drop("count")
    )
    n_duplicate_keys, n_retained_keys = duplicate_keys.selectExpr(
        "count(*)", "count_if(chosen)"
    ).first()

    rows = docs.select(row_key(), F.struct("*").alias("row"))
    deduped = rows.join(
        broadcast_if_small(duplicate_keys, 3 * n_duplicate_keys), "row_key", "anti"
    )
    if n_retained_keys:
        retained_keys = broadcast_if_small(
            duplicate_keys.filter("chosen"), 3 * n_retained_keys
        )
        deduped = deduped.union(
            rows.join(retained_keys, "row_key", "semi").dropDuplicates(["row_key"])
        )
    return deduped.select("row.*")


def _join_regions(
    members: DataFrame,
    sets: DataFrame,
    rule: LinkRule,
    capacity: int,
    workspace: Workspace,
) -> DataFrame:
    """Split regions that exceed task capacity level by level, and self-join the rest."""
    members = members.selectExpr(
        "string(region)",
        "set_no",
        "size",
        "true AS home",
        "false AS settled",
        "NULL AS before",
    )
    links = []
    for level in count():
        loads = workspace.save(
            f"loads_{level}", _compute_region_loads(members, capacity)
        )
        with_loads = members.drop("before").join(loads, "region")
        with_loads = with_loads.withColumn(
            "home", F.expr("IF(unsettled_only, NOT settled, home)")
        )
        links.append(
            _join_within_regions(with_loads.filter("NOT splits"), sets, rule, capacity)
        )
        if loads.filter("splits").isEmpty():
            break
        split_rows = workspace.save(
            f"cells_{level}",
            _split_regions(with_loads.filter("splits"), sets, rule, capacity),
        )
        links.append(split_rows.filter("region IS NULL").select("a", "b", "similarity"))
        members = split_rows.filter("region IS NOT NULL").drop("a", "b", "similarity")
    return reduce(DataFrame.union, links)


def _compute_region_loads(members: DataFrame, capacity: int) -> DataFrame:
    """Count home (`load`) and `total` shingles for each region with pairs left to compare."""
    regions = members.groupBy("region").agg(
        F.expr("sum(IF(home, size, 0)) AS at_home"),
        F.expr("sum(IF(settled, 0, size)) AS unsettled"),
        F.expr("sum(size) AS total"),
        F.expr("count(*) AS n_members"),
        F.expr("max(bigint(before)) AS before"),
    )
    return regions.filter("n_members > 1 AND least(at_home, unsettled) > 0").selectExpr(
        "region",
        "total",
        "unsettled < at_home AS unsettled_only",
        "least(at_home, unsettled) AS load",
        f"load > {capacity} AND nvl(load <= {SPLIT_PROGRESS_THRESHOLD} * before, true) AS splits",
    )


def _split_regions(
    members: DataFrame, sets: DataFrame, rule: LinkRule, capacity: int
) -> DataFrame:
    """Split regions chunk by chunk. Return cell members, plus link rows with a null `region`."""

    def split_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("set_no")
        ids, is_pivot, is_home = (
            chunk[name].to_numpy() for name in ("set_no", "pivot", "home")
        )
        non_pivots = np.flatnonzero(~np.isin(ids, ids[is_pivot]))
        shingles = SetCollection(chunk["shingles"])
        links, cells = split(
            shingles, np.flatnonzero(is_pivot), non_pivots, is_home[non_pivots], rule
        )
        tables = [links_to_table(links, ids)]
        for cell_idx, (rows, home_mask, settled_mask) in enumerate(cells):
            columns = {
                "region": pa.repeat(f"{chunk['region'][0]}/{cell_idx}", len(rows)),
                "set_no": ids[rows],
                "size": shingles.sizes[rows],
                "home": home_mask,
                "settled": settled_mask,
                "before": pa.repeat(chunk["load"][0], len(rows)),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables, promote_options="default")

    hash_expr = "xxhash64(region, set_no)"
    n_chunks = f"ceil(total / {capacity})"
    pivots = top_n_per_group(
        members.filter("home"), ["region"], [F.expr(hash_expr)], NUM_PIVOTS, "place"
    )
    common_cols = ["region", "set_no", "home", "load"]
    chunk_ids = f"sequence(0, {n_chunks} - 1)"
    pivots = pivots.selectExpr(
        *common_cols, "true AS pivot", f"explode({chunk_ids}) AS chunk"
    )
    chunk_members = members.selectExpr(
        *common_cols, "false AS pivot", f"pmod({hash_expr}, {n_chunks}) AS chunk"
    )
    schema = "region string, set_no long, size long, home boolean, settled boolean, before long"
    grouped = (
        pivots.union(chunk_members)
        .join(sets.drop("size"), "set_no")
        .groupBy("region", "chunk")
    )
    return grouped.applyInArrow(split_chunk, f"{_LINKS_DDL}, {schema}")


def _join_within_regions(
    members: DataFrame, sets: DataFrame, rule: LinkRule, capacity: int
) -> DataFrame:
    """Self-join each region within a task. Oversized regions are hash-partitioned into blocks, home
    members first, and each home block is joined with every later block in a separate task.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("turn")
        links = self_join_region(
            SetCollection(tile["shingles"]), tile["home"].to_numpy(), rule
        )
        return links_to_table(links, tile["set_no"].to_numpy())

    block_members = members.selectExpr(
        "region",
        "set_no",
        "xxhash64(region, set_no) AS turn",
        f"ceil(load / {capacity}) AS hosts",
        f"hosts + ceil((total - load) / {capacity}) AS blocks",
        "IF(home, pmod(turn, hosts), hosts + pmod(turn, blocks - hosts)) AS block",
    )
    tiles = block_members.withColumn(
        "other", F.expr("explode(sequence(0, IF(block < hosts, blocks, hosts) - 1))")
    ).selectExpr(
        "region",
        "set_no",
        "turn",
        "block <= other AS home",
        "least(block, other) AS host",
        "greatest(block, other) AS visitor",
    )
    grouped = tiles.join(sets.drop("size"), "set_no").groupBy(
        "region", "host", "visitor"
    )
    return grouped.applyInArrow(join_tile, _LINKS_DDL)


def _to_document_links(links: DataFrame, rows: DataFrame) -> DataFrame:
    ids = rows.filter("row_no = set_no").select("set_no", "representative_id")
    doc_links = links.join(ids.toDF("a", "one"), "a").join(ids.toDF("b", "two"), "b")
    endpoint_exprs = "least(one, two) AS doc_id", "greatest(one, two) AS other_id"
    return doc_links.selectExpr(*endpoint_exprs, "similarity").distinct()


def _with_components(
    rows: DataFrame, links: DataFrame, workspace: Workspace
) -> DataFrame:
    components = connected_components(links.selectExpr("doc_id AS a", "other_id AS b"))
    components = workspace.save(
        "components", components.withColumnRenamed("node", "representative_id")
    )
    return left_join_lookup(
        rows, components, "representative_id", spread_by="row_no"
    ).selectExpr(
        "row_key.doc_id",
        "size AS n_shingles",
        "nvl(component, representative_id) AS component_id",
        "representative_id",
        "row_key",
    )
