"""Test BPE encoding and decoding against `tokenizers`, and lexicon lookups against a dict."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm import jobs
from ordermart.llm.bpe import decode_ids, encode_texts, with_tokens
from ordermart.llm.byte_pairs import BytePairs
from ordermart.llm.lexicon import Lexicon, compile_lexicon
from tests.llm.corpus import generate_prose, read_table_rows
from tests.support import assert_rows_equal, make_df

EDGE_CASE_FRAGMENTS = [
    *(" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "　", "​", "\0"),
    *(
        "'",
        "'s",
        "'S",
        "'re",
        "'ll",
        "'v",
        "e",
        "t",
        "d",
        "the",
        "The",
        "ing",
        "12",
        "½",
    ),
    *(
        "!",
        "...",
        "é",
        "é",
        "日本",
        "😀",
        "\U00010940",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ),
]


def vocabulary_path(name: str = jobs.VOCABULARY_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_token_ids(texts: list) -> list[list[int]]:
    reference = tokenizers.Tokenizer.from_file(vocabulary_path())
    return [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def make_lexicon(entries: dict, folder: Path) -> Lexicon:
    (folder / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon(str(folder / "lexicon"))


@pytest.fixture(scope="module")
def coders(tmp_path_factory):
    bpe = BytePairs.from_file(vocabulary_path())
    words = [
        word.encode()
        for word in ("the", " the", "thee", "ing", "theing", " ", "'s", "12")
    ]
    entries = {word: bpe.merge(word) for word in words}
    lexicon = make_lexicon(entries, tmp_path_factory.mktemp("bpe"))
    return tokenizers.Tokenizer.from_file(vocabulary_path()), bpe, lexicon


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_edge_case_encoding_matches_reference(coders, texts):
    reference, bpe, lexicon = coders
    ids = encode_texts(pa.array(texts, pa.string()), bpe, lexicon)
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert decode_ids(ids, bpe.tokens).to_pylist() == texts


def test_tokens_do_not_cross_text_boundaries(coders):
    texts = ["a<|endof", "text|>'", "", "s ", "b<|endoftext|>", "<|endoftext|>"]
    assert encode_texts(
        pa.array(texts), *coders[1:]
    ).to_pylist() == reference_token_ids(texts)


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decoding_arbitrary_ids_matches_reference(coders, ids):
    reference, bpe, _ = coders
    decoded = decode_ids(
        pa.array([ids, None, [None]], pa.list_(pa.int32())), bpe.tokens
    )
    assert decoded.to_pylist() == [
        reference.decode(ids, skip_special_tokens=False),
        "",
        "",
    ]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("ab", max_size=5).map(str.encode), st.lists(st.integers(0, 2))
    ),
    st.lists(st.text("abc", max_size=6).map(str.encode)),
)
def test_lexicon_lookup_matches_dict(tmp_path_factory, entries, extra_words):
    words = [*entries, *extra_words]
    lexicon = make_lexicon(entries, tmp_path_factory.mktemp("lexicon"))
    is_known, ids = lexicon.look_up(pa.array(words, pa.binary()))
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries.get(word, []) for word in words]


def test_lexicon_shares_common_suffixes(tmp_path):
    entries = {
        bytes([first_byte]) + b"ation": [first_byte, 999] for first_byte in range(100)
    }
    assert len(make_lexicon(entries, tmp_path).arc_keys) == 100 + len("ation") + 1


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairs.from_file(vocabulary_path("word_bpe_49k.json"))


def test_token_digests_match_reference(spark, sample_dir):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(*read_table_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text or ""))
        for doc_id, text, ids in zip(doc_ids, texts, reference_token_ids(texts))
    ]
    assert_rows_equal(jobs.token_digests(spark, sample_dir), expected)


@pytest.mark.parametrize("filled", [False, True])
def test_handles_edge_case_rows_and_empty_input(spark, filled):
    texts = (
        [None, "", "twice", "twice", "ab" * 40_000, generate_prose(100_000, 1)]
        if filled
        else []
    )
    docs = make_df(
        spark, "text string, token_ids string", [(text, "x") for text in texts]
    )
    tokenizer = jobs.build_corpus_tokenizer(docs)
    actual = with_tokens(docs, tokenizer).withColumn(
        "text", tokenizer.decode("token_ids")
    )
    expected = [
        (text or "", ids, len(ids))
        for text, ids in zip(texts, reference_token_ids(texts))
    ]
    assert_rows_equal(actual, [(*row, row[0]) for row in expected])
    assert_rows_equal(
        docs.select(tokenizer.encode("text")), zip(reference_token_ids(texts))
    )
