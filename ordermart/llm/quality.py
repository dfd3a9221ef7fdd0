"""Classify text quality by comparing compressed sizes under two dictionaries.

One zstandard dictionary is trained on good examples and one on bad examples. Each text is
compressed with both, and the normalised size difference is calibrated to a probability by
logistic regression on examples held out from both dictionaries.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import make_batch_udf, sanitize_utf8
from ordermart.llm.workspace import Workspace, sample_rows

COMPRESSION_LEVEL = 5
DICTIONARY_BYTES = 256 * 1024
# Dictionary training selects the most representative segments of this length.
SEGMENT_BYTES = 50
# Compress in chunks, because the dictionary has little effect far into a long text.
CHUNK_BYTES = 2048
RIDGE_PENALTY = 0.01
MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class CompressionClassifier:
    bad_dictionary: bytes
    good_dictionary: bytes
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return _sigmoid(
            _extract_features(texts, self.bad_dictionary, self.good_dictionary)
            @ self.weights
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 24 << 20,
) -> CompressionClassifier:
    """Fit a classifier on the (`doc_id`, `text`) rows whose `quality` in `labels` is 0 or 1.

    Uses a uniform sample of full texts, limited to `max_examples` texts and `max_bytes` in total.
    Texts are deduplicated and given their majority label. Null and other labels are ignored.
    With no examples, every text scores 0.5; with only one class, all scores are biased towards it.
    """
    text = sanitize_utf8("text").cast("binary")
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("digest"))
    metadata = texts.selectExpr("doc_id", "digest", "length(text) AS size")
    labelled = (
        metadata.join(
            labels.select("doc_id", "quality").filter("quality IN (0, 1)"), "doc_id"
        )
        .filter(f"size <= {max_bytes}")
        .groupBy("digest", "size")
        .agg(F.expr("avg(quality) >= 0.5 AS good"), F.expr("min(doc_id) AS doc_id"))
    )
    with Workspace(docs.sparkSession, "quality") as workspace:
        sample = (
            sample_rows(workspace.save("labelled", labelled), "digest", max_examples)
            .withColumn("total", F.expr("sum(size) OVER (ORDER BY digest)"))
            .filter(f"total <= {max_bytes}")
        )
        sampled_texts = texts.join(F.broadcast(sample), ["doc_id", "digest"])
        examples = sampled_texts.dropDuplicates(["digest"]).toArrow().sort_by("digest")
    return fit_classifier_from_texts(
        examples["text"].to_pylist(), examples["good"].to_pylist()
    )


def fit_classifier_from_texts(
    texts: list[bytes], labels: list[bool]
) -> CompressionClassifier:
    """Train each class's dictionary on every second example and calibrate on the rest."""
    bad_texts, good_texts = (
        [t for t, y in zip(texts, labels) if y == label] for label in (0, 1)
    )
    dictionaries = _train_dictionary(bad_texts[1::2]), _train_dictionary(
        good_texts[1::2]
    )
    features = _extract_features(bad_texts[::2] + good_texts[::2], *dictionaries)
    targets = np.repeat([0.0, 1.0], [len(bad_texts[::2]), len(good_texts[::2])])
    return CompressionClassifier(
        *dictionaries, _fit_logistic_regression(features, targets)
    )


def with_quality_score(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Add a `quality_score` in [0, 1], computed from the full `text` alone.

    Null text is scored as an empty string, and identical texts get identical scores. Empty input
    produces empty output. An existing `quality_score` column is overwritten.
    """
    score_udf = make_batch_udf(
        lambda texts: pa.array(classifier.scores(texts.to_pylist())), "double"
    )
    return docs.withColumn(
        "quality_score", score_udf(sanitize_utf8("text").cast("binary"))
    )


def _pieces(text: bytes) -> list[bytes]:
    n_chunks = max(1, math.ceil(len(text) / CHUNK_BYTES))
    return [
        text[a:b]
        for a, b in pairwise(len(text) * i // n_chunks for i in range(n_chunks + 1))
    ]


def _train_dictionary(texts: list[bytes]) -> bytes:
    chunks = [chunk for text in texts for chunk in _pieces(text)]
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, chunks, k=SEGMENT_BYTES, d=8, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Not enough training data, so fall back to the raw text as the dictionary.
        return b"".join(chunks)[:DICTIONARY_BYTES]
    return dictionary.as_bytes()


def _compressed_sizes(texts: list[list[bytes]], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
    return np.array(
        [sum(map(len, map(compressor.compress, chunks))) for chunks in texts], float
    )


def _extract_features(
    texts: list[bytes], bad_dictionary: bytes, good_dictionary: bytes
) -> np.ndarray:
    """Return the normalised size difference, with controls for compression ratio and length.

    Repetitive text compresses well without a dictionary, and frame headers dominate short text.
    """
    chunked = [_pieces(text) for text in texts]
    bad_size = _compressed_sizes(chunked, bad_dictionary)
    good_size = _compressed_sizes(chunked, good_dictionary)
    n_chunks = np.array([len(chunks) for chunks in chunked])
    raw_size = np.array([len(text) for text in texts]) + n_chunks * _compressed_sizes(
        [[b""]], b""
    )
    size_diff = (bad_size - good_size) / (bad_size + good_size)
    log_ratio = np.log(good_size / raw_size)
    inv_sqrt_len = np.sqrt(n_chunks / raw_size)
    features = [
        size_diff,
        log_ratio,
        inv_sqrt_len,
        size_diff * inv_sqrt_len,
        log_ratio * inv_sqrt_len,
    ]
    return np.column_stack([np.ones(len(texts)), *features])


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression on standardised features (Newton's method with line search)."""
    weights, scaler = np.zeros(features.shape[1]), np.eye(features.shape[1])
    if not len(features):
        return weights
    std = np.maximum(features[:, 1:].std(axis=0), 1e-4)
    scaler[0, 1:] = -features[:, 1:].mean(axis=0) / std
    scaler[1:, 1:] /= std
    features = features @ scaler

    def loss(weights: np.ndarray) -> float:
        margins = (2 * targets - 1) * (features @ weights)
        return np.logaddexp(0, -margins).sum() + RIDGE_PENALTY * weights @ weights / 2

    for _ in range(MAX_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probs - targets) + RIDGE_PENALTY * weights
        )
        weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )
    return scaler @ weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
