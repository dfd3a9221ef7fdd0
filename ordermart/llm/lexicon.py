"""A memory-mapped, minimal acyclic finite-state transducer (FST) from words to token ids.

Each arc consumes a byte and emits the remaining common id prefix of all words that pass through
it. Emitting outputs as early as possible lets words with a common suffix share states. See Mihov
and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers" (2001).
"""

from collections.abc import Mapping
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from ordermart.llm.batches import (
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# The input alphabet is the 256 byte values plus an end-of-word marker.
END_OF_WORD = 256
ALPHABET_SIZE = 257
_UINT32_DTYPE = np.dtype("<u4")


def compile_lexicon(entries: Mapping[bytes, list[int]]) -> bytes:
    """Build and serialise the FST: a three-integer header, then the five arrays of `Lexicon`."""
    states: dict[tuple, int] = {(): 0}
    outputs: dict[tuple, int] = {(): 0}

    def build_state(words: list[tuple], depth: int, n_emitted: int) -> int:
        """Get or create the state for words sharing their first `depth` bytes, `n_emitted` ids."""
        arcs = []
        for symbol, group in groupby(words, lambda entry: entry[0][depth : depth + 1]):
            group = list(group)
            prefix = (
                commonprefix([ids for _, ids in group])
                if len(group) > 1
                else group[0][1]
            )
            target = build_state(group, depth + 1, len(prefix)) if symbol else 0
            output = outputs.setdefault(prefix[n_emitted:], len(outputs))
            arcs.append((symbol[0] if symbol else END_OF_WORD, target, output))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    root = build_state(
        sorted((word, tuple(ids)) for word, ids in entries.items()), 0, 0
    )
    arcs = np.fromiter(chain.from_iterable(states), np.dtype((np.int64, 3))).T.copy()
    arcs[0] += ALPHABET_SIZE * np.repeat(
        np.arange(len(states)), [len(state) for state in states]
    )
    if len(states) * ALPHABET_SIZE > np.iinfo(_UINT32_DTYPE).max:
        raise ValueError("Too many words for one lexicon")
    header = [root, arcs.shape[1], len(outputs) + 1]
    ids = np.fromiter(chain.from_iterable(outputs), np.int64)
    buffer = np.concatenate(
        [header, *arcs, lengths_to_offsets([len(ids) for ids in outputs]), ids]
    )
    return buffer.astype(_UINT32_DTYPE).tobytes()


class Lexicon:
    """A compiled lexicon. All processes on a host share one copy through the page cache."""

    def __init__(self, path: str):
        buffer = np.asarray(np.memmap(path, _UINT32_DTYPE, "r"))
        self.root, n_arcs, n_offsets = buffer[:3].tolist()
        arrays = np.split(buffer[3:], np.cumsum([n_arcs, n_arcs, n_arcs, n_offsets]))
        (
            self.arc_keys,
            self.arc_targets,
            self.arc_outputs,
            self.output_offsets,
            self.ids,
        ) = arrays

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found and each word's ids, using one vectorised traversal."""
        data, offsets = flatten_bytes(words)
        symbols = np.insert(data.astype(_UINT32_DTYPE), offsets[1:], END_OF_WORD)
        found = np.zeros(len(words), bool)
        active = np.arange(len(words) if len(self.arc_keys) else 0)
        cursor = offsets[active] + active
        state = np.full(len(active), self.root, _UINT32_DTYPE)
        word_indices, outputs = [active[:0]], [state[:0]]
        while len(active):
            key = state * ALPHABET_SIZE + symbols[cursor]
            arc = np.searchsorted(self.arc_keys[:-1], key)
            matched = self.arc_keys[arc] == key
            output = self.arc_outputs[arc]
            has_output = matched & (output > 0)
            word_indices.append(active[has_output])
            outputs.append(output[has_output])
            at_end = symbols[cursor] == END_OF_WORD
            found[active[matched & at_end]] = True
            can_advance = matched & ~at_end
            active = active[can_advance]
            cursor = cursor[can_advance] + 1
            state = self.arc_targets[arc[can_advance]]

        word_indices = np.concatenate(word_indices)
        outputs = np.concatenate(outputs)
        order = np.argsort(word_indices, kind="stable")
        order = order[found[word_indices[order]]]
        starts = self.output_offsets[outputs[order]].astype(np.int64)
        lengths = self.output_offsets[outputs[order] + 1] - starts
        token_counts = np.bincount(word_indices[order], lengths, len(words))
        ids = self.ids[concat_ranges(starts, lengths)].astype(np.int32)
        return found, to_list_array(ids, lengths_to_offsets(token_counts))
