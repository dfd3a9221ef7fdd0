"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Run with `spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`. Each stage consumes the full output
of the previous stage. Stages read only the `documents` columns and drop any others; all but the
last return that same schema. Nulls pass through unless a stage documents otherwise, texts of any
length are processed in full, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.bpe import with_tokens
from ordermart.llm.jaccard_join import drop_near_duplicates
from ordermart.llm.jobs import (
    build_corpus_tokenizer,
    fit_quality_classifier,
    read_table,
    token_checksums,
)
from ordermart.llm.mixing import assign_cyclic_weights, mix_sources
from ordermart.llm.quality import with_quality_score
from ordermart.llm.secret_scan import redact_secrets
from ordermart.operators.sizing import repartition_scan
from ordermart.session import build_session, configure
from ordermart.sources.storage import snapshot

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. Null text is scored as an empty string.

    The classifier is fitted on these documents and the labels in `sf_dir`. Duplicate rows are
    kept or dropped together. If there are no labels, all rows are kept.
    """
    docs = _prepare_documents(spark, docs)
    scored = with_quality_score(docs, fit_quality_classifier(docs, sf_dir))
    return scored.filter("quality_score >= 0.5").select(*DOCUMENT_COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping the smallest id.

    Near duplicates have a Jaccard similarity of at least 0.8 over five-word shingles. Rows with
    a null id or no words are always kept.
    """
    return drop_near_duplicates(
        _prepare_documents(spark, docs), shingle_words=5, similarity=0.8
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the text. No rows are dropped, and null text stays null."""
    return _recompute_n_chars(redact_secrets(_prepare_documents(spark, docs)))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclic weights (1, 2, 3, 1, ...), preserving the total word count.

    A document appears up to three times and is truncated if only some of its blocks are sampled.
    A null source sorts last, duplicate rows count separately, and rows with no words are excluded.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return _recompute_n_chars(
        mix_sources(docs, assign_cyclic_weights(docs), max_epochs=3).taken_documents(
            docs
        )
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, with checksums of the ids and decoded text. Null text has no tokens."""
    docs = _prepare_documents(spark, docs)
    encoded = with_tokens(docs, build_corpus_tokenizer(docs))
    return encoded.select(
        "doc_id", "n_tokens", *token_checksums(), "lang", "source", "token_ids"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", deduplicate_documents),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_by_source),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir))
    return docs


def _prepare_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure(spark)
    return repartition_scan(docs.select(*DOCUMENT_COLUMNS))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
