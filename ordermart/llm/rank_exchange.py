"""One step of prefix doubling: assign the same new rank to positions with equal rank pairs.

A position is a block number followed by a `BLOCK_BITS`-bit offset. Its rank is the first position
in its equivalence class, so adjacent positions in a duplicate substring have consecutive ranks.
Pairs are shuffled in compressed, delta-encoded packets, which are far smaller than a row per pair.

Each block deduplicates its pairs before the shuffle. A bucket therefore receives a pair at most
once per block, however often the substring repeats.

With many buckets, sending a packet from every block to every bucket would produce tiny packets.
Pairs are then routed in multiple hops, each resolving some leading digits of their address.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ordermart.llm.batches import hash_combine

BLOCK_BITS = 22
# A `local` packet maps duplicate positions to their first occurrence in the same block.
PACKETS_DDL = "address long, block long, local boolean, size long, packet binary"
_PACKET_SCHEMA = pa.schema(
    {
        "address": "int64",
        "block": "int64",
        "local": "bool",
        "size": "int64",
        "packet": "binary",
    }
)
# Pairs that differ only in these low bits share a bucket, which keeps consecutive runs together.
_RUN_BITS = 8


@dataclass(frozen=True)
class Exchange:
    """The shuffle routing for one step. Pairs hold positions if `ranked`, and text otherwise.

    Each hop resolves the destination address down to a multiple of its stride.
    """

    buckets: int
    strides: tuple[int, ...]
    ranked: bool

    @classmethod
    def sized_for(cls, n_pairs: int, block_bytes: int, ranked: bool) -> "Exchange":
        """Size buckets to about one block's memory, and packets to a few hundred pairs."""
        n_buckets = 3 * n_pairs // block_bytes + 1
        fan_out = 2 * math.isqrt(block_bytes)
        strides = [1]
        while strides[0] * fan_out < n_buckets:
            strides.insert(0, strides[0] * fan_out)
        return cls(
            math.ceil(n_buckets / strides[0]) * strides[0], tuple(strides), ranked
        )

    def send(
        self, positions: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> pa.Table:
        """Build the packets for one block's pairs. `positions` must be in ascending order."""
        if not len(positions):
            return _PACKET_SCHEMA.empty_table()
        address = self._home(positions[:1])[0]
        is_first, local_packets = _deduplicate_within_block(
            positions, find_first_occurrences(left, right), address
        )
        columns = [positions[is_first]]
        columns += [side[is_first] - columns[0] * self.ranked for side in (left, right)]
        return pa.concat_tables(
            [local_packets, self._outward(columns, address, self.strides[0])]
        )

    def rerank(self, packets: DataFrame) -> DataFrame:
        """Sort each bucket's pairs and route new ranks back to blocks, omitting unique pairs."""
        for stride in self.strides[1:]:
            packets = _shuffle_and_process(
                packets, 3, partial(self._outward, stride=stride)
            )
        packets = _shuffle_and_process(packets, 3, self._answer)
        for stride in self.strides[1:]:
            packets = _shuffle_and_process(
                packets, 2, partial(self._homeward, stride=stride)
            )
        return packets

    def _outward(
        self, columns: list[np.ndarray], address: int, stride: int
    ) -> pa.Table:
        run_keys = (
            (side + columns[0] * self.ranked) >> _RUN_BITS for side in columns[1:]
        )
        return _build_packets(
            columns, self._bucket(*run_keys) // stride * stride + address % stride
        )

    def _answer(self, columns: np.ndarray, address: int) -> pa.Table:
        if len(self.strides) > 1:
            columns[:] = columns[:, np.argsort(columns[0], kind="stable")]
        positions = columns[0]
        columns[1:] += positions * self.ranked
        first_idx = find_first_occurrences(*columns[1:])
        is_repeated = first_idx != np.arange(len(first_idx))
        is_repeated[first_idx[is_repeated]] = True
        positions, ranks = positions[is_repeated], positions[first_idx[is_repeated]]
        return self._homeward([positions, positions - ranks], address, self.strides[0])

    def _homeward(
        self, columns: list[np.ndarray], address: int, stride: int
    ) -> pa.Table:
        if stride == 1:
            return _build_packets(columns, columns[0] >> BLOCK_BITS)
        return _build_packets(
            columns, self._home(columns[0]) // stride * stride + address % stride
        )

    def _home(self, positions: np.ndarray) -> np.ndarray:
        return self._bucket(positions >> BLOCK_BITS, 0 * positions)

    def _bucket(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (_hash_pairs(left, right) >> np.uint64(24)).view(np.int64) % self.buckets


def read_ranks(block: int, responses: pa.Table) -> np.ndarray:
    """Return the rank at each offset in a block, or -1 where a unique substring starts."""
    is_local = responses["local"].to_numpy()
    base = block << BLOCK_BITS
    duplicates, local_deltas = _decompress_columns(
        responses["packet"].filter(is_local).to_pylist(), 2
    )
    reranked, rank_deltas = _decompress_columns(
        responses["packet"].filter(~is_local).to_pylist(), 2
    )
    local_first = duplicates - local_deltas
    ranks = np.full(
        max(duplicates.max(initial=base), reranked.max(initial=base)) - base + 1, -1
    )
    ranks[local_first - base] = local_first
    ranks[reranked - base] = reranked - rank_deltas
    ranks[duplicates - base] = ranks[local_first - base]
    return ranks


def find_first_occurrences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the index of each pair's first occurrence.

    Sorting 64-bit keys that pack a hash and an index is several times faster than sorting the
    pairs. Hash collisions are resolved by further passes over only the colliding pairs.
    """
    first_idx = np.arange(len(left))
    index_mask = (1 << len(left).bit_length()) - 1
    keys = _hash_pairs(left, right).view(np.int64) & ~index_mask | first_idx
    keys.sort()
    while len(
        candidates := np.flatnonzero((keys[1:] ^ keys[:-1]) & ~index_mask == 0) + 1
    ):
        run_head = np.maximum.accumulate(
            np.where(np.diff(candidates, prepend=-1) > 1, candidates - 1, 0)
        )
        indices = keys[candidates] & index_mask
        run_head = keys[run_head] & index_mask
        is_equal = (left[indices] == left[run_head]) & (
            right[indices] == right[run_head]
        )
        first_idx[indices[is_equal]] = run_head[is_equal]
        keys = keys[candidates[~is_equal]]
    return first_idx


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return hash_combine(
        hash_combine(np.uint64(1), left.view(np.uint64)), right.view(np.uint64)
    )


def _deduplicate_within_block(
    positions: np.ndarray, first_idx: np.ndarray, address: int
) -> tuple:
    """Return a mask of first occurrences and a local packet that maps duplicates to them."""
    is_first = first_idx == np.arange(len(first_idx))
    duplicates = positions[~is_first]
    local_first = positions[first_idx[~is_first]]
    return is_first, _build_packets(
        [duplicates, duplicates - local_first],
        np.full(len(duplicates), address),
        local=True,
    )


def _shuffle_and_process(
    packets: DataFrame, n_columns: int, handler: Callable[..., pa.Table]
) -> DataFrame:
    """Shuffle packets by address and apply `handler` to their rows. Local packets pass through."""

    def process_group(group: pa.Table) -> pa.Table:
        is_local = group["local"].to_numpy()
        columns = _decompress_columns(
            group.filter(~is_local).sort_by("block")["packet"].to_pylist(), n_columns
        )
        outgoing = handler(columns, group["address"][0].as_py())
        return pa.concat_tables([outgoing, group.filter(is_local).cast(_PACKET_SCHEMA)])

    return packets.groupBy("address").applyInArrow(process_group, PACKETS_DDL)


def _build_packets(
    columns: list[np.ndarray], addresses: np.ndarray, local: bool = False
) -> pa.Table:
    """Group rows into one packet per destination address. The first column is the position."""
    index_bits = len(addresses).bit_length()
    order = np.sort(addresses << index_bits | np.arange(len(addresses)))
    order &= (1 << index_bits) - 1
    bounds = np.flatnonzero(np.diff(addresses[order], prepend=-1, append=-1))
    packets = [
        _compress_columns(*(col[order[a:b]] for col in columns))
        for a, b in pairwise(bounds)
    ]
    first_rows = order[bounds[:-1]]
    headers = (
        addresses[first_rows],
        columns[0][first_rows] >> BLOCK_BITS,
        [local] * len(first_rows),
    )
    return pa.table([*headers, np.diff(bounds), packets], schema=_PACKET_SCHEMA)


def _compress_columns(positions: np.ndarray, *columns: np.ndarray) -> bytes:
    """Delta-encode the positions, split all 64-bit columns into byte planes and compress them."""
    values = np.stack([positions, *columns])
    values[0, 1:] -= positions[:-1]
    planes = values.view(np.uint8).reshape(*values.shape, 8).transpose(0, 2, 1)
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def _decompress_columns(packets: list[bytes], n_columns: int) -> np.ndarray:
    chunks = [np.zeros((n_columns, 0), np.int64)]
    for packet in packets:
        planes = np.frombuffer(zstandard.decompress(packet), np.uint8).reshape(
            n_columns, 8, -1
        )
        values = np.stack(planes.transpose(1, 0, 2), axis=2).view(np.int64)[:, :, 0]
        np.cumsum(values[0], out=values[0])
        chunks.append(values)
    return np.concatenate(chunks, axis=1)
