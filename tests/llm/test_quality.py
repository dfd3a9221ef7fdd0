"""Test the compression-based quality classifier on held-out labels and edge cases."""

import zlib

import numpy as np

from ordermart.llm import jobs
from ordermart.llm.quality import (
    fit_classifier_from_texts,
    fit_classifier,
    with_quality_score,
)
from tests.llm.corpus import generate_words, generate_prose, read_table_rows
from tests.support import make_df, collect_rows


def generate_low_quality_text(count: int, seed: int) -> str:
    return "$$$ ".join(generate_words(count, seed, vocabulary=400)).upper()


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = collect_rows(jobs.quality_scores(spark, sample_dir))
    assert len(rows) == len(read_table_rows(sample_dir, "documents", "doc_id"))
    predictions_by_label = {0: [], 1: []}
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
        if held_out and doc_id in labels:
            predictions_by_label[labels[doc_id]].append(predicted)
    assert np.mean(predictions_by_label[1]) >= 0.97
    assert np.mean(predictions_by_label[0]) <= 0.25


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    texts = [
        (i, (generate_low_quality_text if i % 2 else generate_prose)(60, i))
        for i in range(60)
    ]
    docs = make_df(spark, "doc_id long, text string", texts)
    weights = []
    for flipped in (False, True):
        held_out_ids = {i for i, _ in texts if zlib.crc32(str(i).encode()) % 3 == 1}
        labels = [(i, (i + 1 + (flipped and i in held_out_ids)) % 2) for i, _ in texts]
        data_dir = tmp_path / str(flipped)
        make_df(spark, "doc_id long, quality int", labels).write.parquet(
            f"{data_dir}/labels.parquet"
        )
        weights.append(
            jobs.fit_quality_classifier(docs, str(data_dir)).weights.tolist()
        )
    assert weights[0] == weights[1]


def test_scores_edge_case_rows_on_full_text(spark):
    examples = [
        (
            i,
            (generate_low_quality_text if i % 2 else generate_prose)(30 + 5 * i, i),
            "x",
        )
        for i in range(80)
    ]
    labels = [(i, 1 - i % 2) for i in range(80)] + [
        (0, 1),
        (None, 1),
        (100, None),
        (101, 7),
    ]
    mixed_quality_text = generate_prose(300, 1) + generate_low_quality_text(100_000, 2)
    edge_cases = [
        (100, None, None),
        (101, "", "x"),
        (102, mixed_quality_text, "x"),
        (None, generate_prose(200, 99), "x"),
    ]
    docs = make_df(
        spark,
        "doc_id long, text string, quality_score string",
        examples + edge_cases + edge_cases[-1:],
    )
    classifier = fit_classifier(
        docs, make_df(spark, "doc_id long, quality int", labels)
    )
    rows = collect_rows(
        with_quality_score(docs, classifier).select("doc_id", "quality_score")
    )
    scores = dict(rows)
    assert len(rows) == len(set(rows)) + 1 == 85
    assert 0 <= scores[100] == scores[101] <= 1
    assert scores[102] < 0.5 < scores[None]


def test_handles_empty_input(spark):
    docs = make_df(spark, "doc_id long, text string", [])
    classifier = fit_classifier(docs, make_df(spark, "doc_id long, quality int", []))
    assert classifier.scores([b"", b"anything"]).tolist() == [0.5, 0.5]
    assert collect_rows(with_quality_score(docs, classifier)) == []


def test_single_class_training_always_predicts_that_class():
    texts = [generate_prose(50, seed).encode() for seed in range(9)]
    for label in (False, True):
        scores = fit_classifier_from_texts(texts, [label] * 9).scores(
            [b"", generate_low_quality_text(900, 1).encode(), texts[0]]
        )
        assert (scores > 0.5).tolist() == [label] * 3
