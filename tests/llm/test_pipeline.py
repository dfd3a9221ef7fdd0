"""Test each stage of the corpus pipeline. The credential in this file is a dummy test value."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from ordermart.sources.storage import snapshot
from tests.llm.corpus import DOCUMENTS_DDL, generate_prose
from tests.support import make_df, collect_records


def collect_stage_results(spark, docs, data_dir: str) -> list[list[dict]]:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert not results or tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        docs = snapshot(stage(spark, docs, data_dir))
        results.append(collect_records(docs))
    return results


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def n_words(rows: list[dict]) -> int:
    return sum(len((row["text"] or "").encode().split()) for row in rows)


def test_handles_edge_case_rows_without_labels(spark, tmp_path):
    make_df(spark, "doc_id long, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    long_text = generate_prose(30_000, 1) + " password=made-up"
    texts = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, long_text),
        (None, "no id"),
    ]
    docs = make_df(spark, DOCUMENTS_DDL, [(*row, None, None, None) for row in texts])
    docs = docs.selectExpr(
        "*", *(f"0 AS {name}" for name in ("quality_score", "row", "token_ids"))
    )
    filtered, deduplicated, redacted, mixed, encoded = collect_stage_results(
        spark, docs, str(tmp_path)
    )
    assert len(filtered) == 6 and ids(deduplicated) == ids(redacted) == Counter(
        [1, 2, 3, None]
    )
    assert ids(mixed) == ids(encoded) == Counter([3, None])
    assert {row["text"][-11:] for row in mixed} == {"=[REDACTED]", "no id"}


def test_handles_empty_input(spark, tmp_path):
    make_df(spark, "doc_id long, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_df(spark, DOCUMENTS_DDL, []).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result.columns and result.isEmpty()
