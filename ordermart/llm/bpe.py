"""Byte-level BPE encoding and decoding, with token IDs identical to the `tokenizers` library.

Frequent words in the corpus are encoded once and compiled into a transducer that every task
memory-maps. Only words missing from it fall back to pairwise merging.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import (
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    make_batch_udf,
    make_scalar_udf,
    sanitize_utf8,
)
from ordermart.llm.byte_pairs import MAX_SHORT_WORD_LENGTH, BytePairs
from ordermart.llm.lexicon import Lexicon, compile_lexicon
from ordermart.llm.workspace import Workspace
from ordermart.session import configure
from ordermart.sources.storage import new_temp_folder


@dataclass(frozen=True)
class Tokenizer:
    """Tokenization column functions for one vocabulary. The lexicon affects speed, not results."""

    pairs: BytePairs
    lexicon_file: str

    def encode(self, column: str) -> Column:
        """Encode the full text as token IDs. Null or empty text returns an empty array.

        Special tokens in the text map to their own IDs; none are added automatically.
        """
        return make_batch_udf(self._encode, "array<int>")(sanitize_utf8(column))

    def decode(self, column: str) -> Column:
        """Decode token IDs, including special tokens. A null or empty array returns empty text.

        Null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        tokens = self.pairs.tokens
        return make_batch_udf(lambda ids: decode_ids(ids, tokens), "string")(
            F.col(column)
        )

    def round_trip(self, column: str) -> Column:
        """Encode and decode in a single Python process, returning a struct of `ids` and `text`."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            decoded = decode_ids(ids, self.pairs.tokens)
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "text"])

        return_type = "struct<ids: array<int>, text: string>"
        return make_batch_udf(encode_and_decode, return_type)(sanitize_utf8(column))

    def _encode(self, texts: pa.Array) -> pa.Array:
        return encode_texts(
            texts, self.pairs, Lexicon(SparkFiles.get(self.lexicon_file))
        )


def build_tokenizer(
    docs_df: DataFrame, vocabulary_path: str, max_words: int = 200_000
) -> Tokenizer:
    """Build a tokenizer with a lexicon of up to `max_words` of the most frequent words in `text`.

    The vocabulary file only needs to be readable on the driver. The lexicon is written to the
    cluster's shared folder, where every executor, including any added later, fetches its copy.
    """
    spark = configure(docs_df.sparkSession)
    pairs = BytePairs.from_file(vocabulary_path)
    lexicon_file = new_temp_folder(spark, "lexicon")

    def compile_words(words: list[bytes]) -> bytes:
        ids = pairs.merge_all(pa.array(words, pa.binary()))
        return compile_lexicon(dict(zip(words, ids.to_pylist())))

    with Workspace(spark, "word_counts") as workspace:
        words_df = _get_frequent_words(docs_df, pairs, max_words, workspace)
        word_list_df = words_df.agg(F.expr("collect_list(word) AS words"))
        lexicon_file.write_bytes(
            word_list_df.select(
                make_scalar_udf(compile_words, "binary")("words")
            ).first()[0]
        )
    spark.sparkContext.addFile(lexicon_file.uri())
    return Tokenizer(pairs, lexicon_file.path.rpartition("/")[2])


def with_tokens(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize `text` and add the `token_ids`, `n_tokens` and `decoded_text` columns.

    Each row is encoded independently and in full, so duplicates are preserved and empty input
    produces empty output. Existing columns with these names are overwritten.
    """
    ids = F.col("token_ids.ids")
    text = F.col("token_ids.text")
    return docs_df.withColumn("token_ids", tokenizer.round_trip("text")).withColumns(
        {"token_ids": ids, "n_tokens": F.size(ids).cast("long"), "decoded_text": text}
    )


def encode_texts(texts: pa.Array, pairs: BytePairs, lexicon: Lexicon) -> pa.Array:
    words, text_offsets = pairs.split(texts)
    words = words.dictionary_encode()
    in_lexicon, lexicon_ids = lexicon.look_up(words.dictionary)
    merged_ids = pairs.merge_all(words.dictionary.filter(~in_lexicon))
    indices = np.where(
        in_lexicon,
        np.arange(len(in_lexicon)),
        len(in_lexicon) + np.cumsum(~in_lexicon) - 1,
    )
    ids_per_word = (
        pa.concat_arrays([lexicon_ids, merged_ids]).take(indices).take(words.indices)
    )
    return to_list_array(
        ids_per_word.values, ids_per_word.offsets.to_numpy()[text_offsets]
    )


def decode_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    data, token_offsets = flatten_bytes(token_bytes)
    text_offsets = token_offsets[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ].tolist()
    texts = (
        str(data.data[start:end], "utf-8", "replace")
        for start, end in zip(text_offsets, text_offsets[1:])
    )
    return pa.array(texts, pa.string())


def _get_frequent_words(
    docs_df: DataFrame, pairs: BytePairs, max_words: int, workspace: Workspace
) -> DataFrame:
    def count_per_batch(batches):
        for batch in batches:
            words, counts = pc.value_counts(pairs.split(batch["text"])[0]).flatten()
            yield pa.record_batch({"word": words.cast(pa.binary()), "uses": counts})

    texts_df = docs_df.select(sanitize_utf8("text").alias("text"))
    counts_df = (
        texts_df.mapInArrow(count_per_batch, "word binary, uses long")
        .filter(f"length(word) <= {MAX_SHORT_WORD_LENGTH}")
        .groupBy("word")
        .agg(F.expr("sum(uses) AS uses"))
    )
    counts_df = workspace.save("counts", counts_df.filter("uses > 1"))
    # There are far fewer distinct frequencies than words, so sort only the frequency histogram.
    cumulative_count = F.expr("sum(count) OVER (ORDER BY uses DESC)")
    histogram_df = (
        counts_df.groupBy("uses").count().withColumn("so_far", cumulative_count)
    )
    frequency_cutoff = histogram_df.selectExpr(
        f"nvl(max(IF(so_far > {max_words}, uses, 0)), 0)"
    ).first()[0]
    return counts_df.filter(f"uses > {frequency_cutoff}")
