"""Jobs that run each operator on a full table in a data directory and return a compact report.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.bpe import Tokenizer, build_tokenizer, with_tokens
from ordermart.llm.exact_search import exact_top_k
from ordermart.llm.html_text import with_main_text
from ordermart.llm.jaccard_join import jaccard_join
from ordermart.llm.mixing import assign_cyclic_weights, mix_sources
from ordermart.llm.quality import (
    CompressionClassifier,
    fit_classifier,
    with_quality_score,
)
from ordermart.llm.repeats import remove_duplicate_substrings
from ordermart.llm.secret_scan import LITERAL, PATTERNS, with_secrets
from ordermart.llm.tree_search import find_nearest_neighbours
from ordermart.llm.url_filter import count_words, filter_urls
from ordermart.llm.vectors import is_finite
from ordermart.operators.sizing import repartition_scan
from ordermart.session import configure

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
VOCABULARY_FILE = "byte_bpe_50k.json"
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 3 = 1"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> CompressionClassifier:
    """Fit a classifier on the `labels` table, holding out a third of the ids for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_classifier(docs, labels.filter(f"NOT {HOLDOUT_PREDICATE}"))


def build_corpus_tokenizer(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Build a tokenizer from `VOCABULARY_FILE` in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return build_tokenizer(docs, os.path.join(vocab_dir, VOCABULARY_FILE))


def token_checksums() -> list[Column]:
    """Return SHA-256 columns for `token_ids` (as comma-separated decimals) and `decoded_text`."""
    return [
        F.expr(
            "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256"
        ),
        F.expr("sha2(decoded_text, 256) AS decoded_sha256"),
    ]


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, prediction and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return with_quality_score(
        repartition_scan(docs), fit_quality_classifier(docs, data_dir)
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "quality_score AS score",
        "int(quality_score >= 0.5) AS predicted",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches by inner product for every 100th vector, in 1/1024 fixed point."""
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    vectors = embeddings.selectExpr(
        "vec_id", "transform(embedding, x -> floor(1024 * double(x))) AS vector"
    )
    return exact_top_k(vectors, _sample_queries(100, vectors), k=10)


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 5 neighbours by cosine similarity for every 50th vector."""
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", "embedding AS vector"
    )
    return find_nearest_neighbours(vectors, _sample_queries(50, vectors), k=5).rows


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page, segmenting names with word counts from titles and slugs."""
    pages = read_table(spark, data_dir, "pages")
    title = F.regexp_extract("html", r"(?i)<title[^<>]*>([^<]*)", 1)
    slugs = F.regexp_extract_all("url", F.lit(r"(?<!\p{L})\p{L}++(?:[-_]\p{L}++)++"), 0)
    word_counts = count_words(pages, F.concat_ws(" ", title, slugs))
    verdicts = filter_urls(pages.select("page_id", "url"), URL_RULES, word_counts)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "block_score")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    docs = repartition_scan(read_table(spark, data_dir, "documents"))
    encoded = with_tokens(docs, build_corpus_tokenizer(docs, tokenizer_dir))
    return encoded.select("doc_id", "n_tokens", *token_checksums())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed as duplicate substrings of 100 bytes or more."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = with_main_text(repartition_scan(read_table(spark, data_dir, "pages")))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.9 on 3-word shingles."""
    docs = repartition_scan(read_table(spark, data_dir, "documents"))
    joined = jaccard_join(docs, shingle_words=3, similarity=0.9)
    return joined.documents.select(
        "doc_id", "n_shingles", "component_id", "representative_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document when source weights cycle through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs), max_epochs=3).usage()


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a checksum for the fixed patterns."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_secrets_sql(kind: str) -> str:
        return f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"

    pattern_spans = f"filter(secrets, s -> s.kind != '{LITERAL}')"
    return with_secrets(
        repartition_scan(read_table(spark, data_dir, "documents"))
    ).selectExpr(
        "doc_id",
        *map(count_secrets_sql, PATTERNS),
        f"sha2({format_spans_sql(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
    )


def _sample_queries(step: int, vectors: DataFrame) -> DataFrame:
    return vectors.filter(f"vec_id % {step} = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
