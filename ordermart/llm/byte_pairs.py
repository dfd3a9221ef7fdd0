"""Byte-level BPE tokenizer: pre-tokenizes text into words and applies merges to their bytes."""

import heapq
import json
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from ordermart.llm.batches import to_list_array, flatten_bytes, lengths_to_offsets

LETTER, NUMBER, OTHER, SPACE = range(4)
# Suffixes that form a separate word together with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Vocabulary files store these bytes unchanged and map the rest to code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Merging one pair per iteration takes quadratic time, so longer words use a priority queue.
MAX_SHORT_WORD_LENGTH = 48
_NO_MERGE_RULE = 1 << 62


@dataclass(frozen=True)
class BytePairs:
    """BPE vocabulary. `tokens` maps ids to bytes; `merges` maps id pairs to (rank, merged id)."""

    tokens: pa.Array
    byte_ids: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    specials: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> "BytePairs":
        """Load a `tokenizers` JSON file. Raise `ValueError` unless it is plain byte-level BPE."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        to_byte = dict(enumerate(non_printable, 0x100))
        vocab = config["model"]["vocab"]
        byte_vocab = {
            token.translate(to_byte).encode("latin-1"): i for token, i in vocab.items()
        }
        specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        pairs = (
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        )
        merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        tokens = {i: token for token, i in [*byte_vocab.items(), *specials.items()]}
        table = pa.array(
            [tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary()
        )
        return cls(
            table, [byte_vocab[bytes([byte])] for byte in range(256)], merges, specials
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts, returning a flat array of words and each text's offsets into it.

        A word is a special token, a contraction, a run of one character class (letters, numbers or
        other symbols) with an optional leading space, or the remaining whitespace between these.
        """
        data, offsets = flatten_bytes(texts)
        longest_first = sorted(self.specials, key=len, reverse=True)
        special_re = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        text_spans = pairwise(offsets.tolist())
        special_spans = [
            m.span() for span in text_spans for m in special_re.finditer(data, *span)
        ]
        hard_splits = np.zeros(len(data) + 1, bool)
        hard_splits[offsets] = hard_splits[np.array(special_spans, np.int64)] = True

        classes = _classify_bytes(data)
        splits = hard_splits.copy()
        splits[1:-1] |= classes[1:] != classes[:-1]
        last_space = np.flatnonzero(
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~hard_splits[1:-1]
        )
        splits[last_space + 1] = data[last_space] != ord(" ")
        while (is_continuation_byte := (data[last_space] & 0xC0) == 0x80).any():
            last_space -= is_continuation_byte
        splits[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & splits[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~hard_splits[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            splits[matches + 1], splits[matches + 1 + len(suffix)] = False, True
        for start, end in special_spans:
            splits[start + 1 : end] = False

        starts = np.flatnonzero(splits)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
        return words, np.searchsorted(starts, offsets)

    def merge_all(self, words: pa.Array) -> pa.ListArray:
        """Return the result of `merge` for each word, using a vectorized path for short words."""
        words = words.cast(pa.large_binary())
        is_special = pc.is_in(words, pa.array(self.specials, words.type))
        use_scalar = np.asarray(
            pc.or_(
                pc.greater(pc.binary_length(words), MAX_SHORT_WORD_LENGTH), is_special
            )
        )
        data, offsets = flatten_bytes(words.filter(~use_scalar))
        ids = np.array(self.byte_ids)[data]
        word_idx = np.repeat(np.flatnonzero(~use_scalar), np.diff(offsets))
        scalar_ids = pa.array(
            map(self.merge, words.filter(use_scalar).to_pylist()), pa.list_(pa.int32())
        )
        results = [
            (
                np.flatnonzero(use_scalar)[scalar_ids.value_parent_indices()],
                scalar_ids.values,
            )
        ]

        rules = self._rules_at(ids, word_idx, np.arange(len(ids)))
        while len(ids):
            starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
            best = np.minimum.reduceat(rules >> 32 << 32 | np.arange(len(ids)), starts)
            can_merge = best < _NO_MERGE_RULE
            active = np.repeat(can_merge, np.diff(starts, append=len(ids)))
            results.append((word_idx[~active], ids[~active]))
            left = best[can_merge] & 0xFFFFFFFF
            ids[left], rules[left], active[left + 1] = (
                rules[left] & 0xFFFFFFFF,
                -1,
                False,
            )
            ids = ids[active]
            word_idx = word_idx[active]
            rules = rules[active]
            left = np.flatnonzero(rules < 0)
            changed = np.concatenate([np.maximum(left - 1, 0), left])
            rules[changed] = self._rules_at(ids, word_idx, changed)

        word_idx, ids = map(np.concatenate, zip(*results))
        ordered_ids = ids[np.argsort(word_idx, kind="stable")].astype(np.int32)
        return to_list_array(
            ordered_ids, lengths_to_offsets(np.bincount(word_idx, minlength=len(words)))
        )

    @cached_property
    def _merge_table(self) -> tuple[pd.Index, np.ndarray]:
        pairs, rules = (
            np.array([*self.merges.items()], np.int64).reshape(-1, 2, 2).swapaxes(0, 1)
        )
        return pd.Index(pairs @ [1 << 32, 1]), np.append(
            rules @ [1 << 32, 1], _NO_MERGE_RULE
        )

    def _rules_at(
        self, ids: np.ndarray, word_idx: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        """Return the packed (rank, merged id) for each position and the next token in its word."""
        pairs, rules = self._merge_table
        next_pos = np.minimum(pos + 1, len(ids) - 1)
        matched = rules[pairs.get_indexer(ids[pos] << 32 | ids[next_pos])]
        return np.where(
            (next_pos > pos) & (word_idx[next_pos] == word_idx[pos]),
            matched,
            _NO_MERGE_RULE,
        )

    def merge(self, word: bytes) -> list[int]:
        """Encode a word as token ids, merging the lowest-rank pair first (leftmost on ties)."""
        if word in self.specials:
            return [self.specials[word]]
        get_rule = self.merges.get
        # Doubly linked list with a sentinel at each end that never merges.
        ids = [None, *(self.byte_ids[byte] for byte in word), None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (rule, i) for i, rule in enumerate(map(get_rule, zip(ids, ids[1:]))) if rule
        ]
        heapq.heapify(heap)
        while heap:
            rule, left = heapq.heappop(heap)
            right = next_pos[left]
            if get_rule((ids[left], ids[right])) is rule:
                ids[left], ids[right] = rule[1], None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for pos in (prev_pos[left], left):
                    if rule := get_rule((ids[pos], ids[next_pos[pos]])):
                        heapq.heappush(heap, (rule, pos))
        return [token for token in ids if token is not None]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    match_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer.get("add_prefix_space"))
        and not any(map(model.get, unsupported))
        and not any(
            token.get(flag) for token in config["added_tokens"] for flag in match_flags
        )
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte of UTF-8 text with the class of the character it belongs to."""
    ascii_classes = bytes(_classify_code_points(range(0x80))).ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(0x110000, np.uint8)
    lookup[distinct] = _classify_code_points(distinct)
    classes[non_ascii] = np.repeat(
        lookup[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes


def _classify_code_points(code_points) -> list[int]:
    """Classify code points using `tokenizers`, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {"a": LETTER, "1": NUMBER, "!": OTHER}
    return [
        next(
            (
                char_class
                for char, char_class in probes.items()
                if len(split(char + chr(cp))) == 1
            ),
            SPACE,
        )
        for cp in code_points
    ]
