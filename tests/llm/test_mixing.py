"""Test source mixing against reference targets, and output blocks against the input texts."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermart.llm import jobs
from ordermart.llm.mixing import assign_cyclic_weights, mix_sources, permute_index
from tests.llm.corpus import read_table_rows
from tests.support import make_df, get_executed_plan, collect_records, collect_rows

DOCS_DDL = "doc_id long, text string, source string"


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}, {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def assert_usage_matches_targets(usage: list[dict], docs: list[tuple]) -> None:
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in docs:
        sizes[source] += len((text or "").encode().split())
    targets = reference_targets(sizes)
    assert len(usage) == len(docs)
    for row in usage:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        epochs = row["target"] / max(row["source_size"], 1)
        assert (
            int(epochs) * row["size"]
            <= row["taken"]
            <= min(int(epochs) + 1, 3) * row["size"]
        )
        sampled_counts[row["source"]] += row["taken"]
    assert sampled_counts == pytest.approx(targets, abs=0.5)


def make_edge_case_documents() -> list[tuple]:
    def make_text(doc_id: int, count: int) -> str:
        return " \n".join(f"{doc_id}:{position}" for position in range(count))

    docs = [(i, make_text(i, 1 + i % 40), "hot") for i in range(200)]
    docs += [
        (300, make_text(300, 3000), None),
        (301, make_text(301, 5), "Tiny"),
        (302, make_text(302, 900), "é"),
    ]
    docs += [(303, None, "hot"), (304, "", "void"), (305, " \t", "Tiny")]
    return docs + [(None, "a\xa0b c", "😀")]


def test_source_mix_meets_targets_without_python_udfs(spark, sample_dir):
    usage = jobs.source_mix(spark, sample_dir)
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_usage_matches_targets(collect_records(usage), docs)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_executed_plan(usage))


def test_mix_of_edge_case_and_duplicate_rows_is_independent_of_partitioning(spark):
    docs = make_edge_case_documents() + make_edge_case_documents()[150:203]
    results = []
    for n_partitions in (1, 5):
        df = make_df(spark, DOCS_DDL, docs).repartition(n_partitions)
        df = df.selectExpr("*", "'x' AS size", "'x' AS row_key")
        results.append(
            collect_records(
                mix_sources(df, assign_cyclic_weights(df), 3, 16, 8).usage()
            )
        )
    assert_usage_matches_targets(results[0], docs)
    assert sorted(map(str, results[0])) == sorted(map(str, results[1]))


def test_blocks_and_documents_contain_sampled_words(spark):
    df = make_df(spark, DOCS_DDL, make_edge_case_documents()[:-1])
    mix = mix_sources(df, assign_cyclic_weights(df), block_words=16, shard_blocks=50)
    sampled_counts = {
        row["doc_id"]: row["taken"]
        for row in collect_records(mix.usage())
        if row["taken"]
    }
    blocks = collect_records(mix.blocks(df))
    word_counts = Counter(word for block in blocks for word in block["words"])
    assert (
        Counter(int(word.split(":")[0]) for word in word_counts.elements())
        == sampled_counts
    )
    texts = [row["text"] for row in collect_records(mix.taken_documents(df))]
    assert word_counts == Counter(" ".join(texts).split())
    assert len({(block["shard"], block["slot"]) for block in blocks}) == len(blocks)
    assert sum(len(block["words"]) != 16 for block in blocks) <= 3 * 4
    assert len({block["source"] for block in blocks if block["shard"] == 0}) >= 3


def test_sources_with_missing_or_invalid_weights_are_not_sampled(spark):
    df = make_df(spark, DOCS_DDL, make_edge_case_documents())
    weight_rows = [
        ("é", 0.3),
        (None, 0.1),
        ("Tiny", -1.0),
        ("hot", math.nan),
        ("😀", math.inf),
    ]
    weights = make_df(spark, "source string, weight double", weight_rows)
    usage = mix_sources(df, weights, max_epochs=1.5).usage()
    sampled_counts = dict(collect_rows(usage.groupBy("source").sum("taken")))
    assert sampled_counts == {
        "é": 1350,
        None: 4500,
        "hot": 0,
        "Tiny": 0,
        "void": 0,
        "😀": 0,
    }


def test_handles_empty_input(spark):
    df = make_df(spark, DOCS_DDL, [])
    mix = mix_sources(df, assign_cyclic_weights(df))
    assert collect_rows(mix.usage()) == collect_rows(mix.blocks(df)) == []


def test_permute_index_is_bijective_for_each_size(spark):
    indices = spark.range(1, 40).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS place"
    )
    permuted = collect_rows(
        indices.withColumn("to", permute_index(F.col("place"), F.col("size"), F.lit(7)))
    )
    assert {(size, new_index) for size, _, new_index in permuted} == {
        (size, index) for size, index, _ in permuted
    }
    assert (
        sum(index == new_index for _, index, new_index in permuted) < len(permuted) / 10
    )
