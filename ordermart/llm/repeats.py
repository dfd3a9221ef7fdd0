"""Exact substring deduplication using distributed prefix doubling over the corpus suffixes.

The distinct texts are concatenated. A suffix's initial rank is its first few bytes, read as an
integer. Each iteration pairs that rank with the rank at an increasing offset, and Spark shuffles,
sorts and reranks the pairs, doubling the prefix length that a rank represents. A suffix is
discarded as soon as it is unique, and iteration stops at the length threshold. See Dementiev et
al., "Better External Memory Suffix Array Construction" (2008), on doubling with discarding.

Most suffixes can be pruned before the first iteration. Substrings of about half the threshold are
selected as anchors by content alone, so every occurrence of an anchor is selected. A substring
that contains a unique anchor cannot be a duplicate.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import (
    GOLDEN_RATIO_64,
    hash_combine,
    lengths_to_offsets,
    concat_ranges,
)
from ordermart.llm.rank_exchange import BLOCK_BITS, PACKETS_DDL, Exchange, read_ranks
from ordermart.llm.workspace import Workspace, broadcast_if_small
from ordermart.operators.joins import left_join_lookup
from ordermart.sources.storage import snapshot

# A block id is the partition id followed by a per-task block index of this many bits.
TASK_BLOCK_BITS = 17
_KEY_DDL = "struct<doc_id: long, digest: binary>"
_KEY_TYPE = pa.struct({"doc_id": pa.int64(), "digest": pa.binary()})
_SEGMENT_TYPE = pa.struct({"key": _KEY_TYPE, "offset": pa.int64(), "size": pa.int64()})


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, block_bytes: int = 1 << BLOCK_BITS
) -> DataFrame:
    """Add `removed_spans`, `kept_bytes` and `kept_text` to each (`doc_id`, `text`) row.

    A byte of the UTF-8 text is removed if it is part of a substring of `min_bytes` that also occurs
    earlier, either in a document with a smaller id or in the same document. Substrings never cross
    document boundaries. Spans are the maximal removed byte ranges, as `start` and exclusive `end`.
    Where a span boundary splits a character, `kept_text` contains U+FFFD.

    Null text is treated as empty, and text longer than `block_bytes` is split across tasks. Rows
    with a null id sort last. Rows with the same id and text are treated as one document and get the
    same result; different texts with the same id are ordered by SHA-256. Empty input produces empty
    output, and existing columns with the same names as the added ones are overwritten.
    """
    if not 16 <= min_bytes < block_bytes <= 1 << BLOCK_BITS:
        raise ValueError(f"Expected 16 <= min_bytes < block_bytes <= {1 << BLOCK_BITS}")
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    key = F.struct(doc_id.alias("doc_id"), F.unhex(F.sha2(data, 256)).alias("digest"))
    texts = docs.select(key.alias("key"), data.alias("data")).filter(
        f"length(data) >= {min_bytes}"
    )

    with Workspace(docs.sparkSession, "repeats") as workspace:
        duplicate_docs = workspace.save(
            "copies", _find_duplicate_document_spans(texts, workspace)
        )
        originals = texts.join(
            broadcast_if_small(duplicate_docs, 6 * duplicate_docs.count()),
            "key",
            "anti",
        )
        blocks = workspace.save(
            "blocks", _pack_text_blocks(originals, min_bytes, block_bytes)
        )
        segments = workspace.save("strips", blocks.select("block", "strips"))
        candidate_ranges = _find_candidate_ranges(
            blocks, min_bytes, block_bytes, workspace
        )
        workspace.release("blocks", "anchors")
        ranks = _rank_suffixes(candidate_ranges, min_bytes, block_bytes, workspace)
        removals = snapshot(
            _merge_document_spans(
                _find_duplicate_spans(segments, ranks, min_bytes).unionByName(
                    duplicate_docs
                )
            )
        )

    n_values = removals.selectExpr("nvl(sum(5 + 2 * size(spans)), 0)").first()[0]
    df = docs.select(key.alias("key"), F.struct("*").alias("row"))
    df = df.join(broadcast_if_small(removals, n_values), "key", "left")
    row = F.col("row").withField("removed_spans", F.expr("nvl(spans, array())"))
    df = df.select(row.alias("row")).select("row.*")
    df = df.withColumn("kept_bytes", _remove_spans(data, F.col("removed_spans")))
    return df.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _find_duplicate_document_spans(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return a full-length span for each exact duplicate of an earlier document."""
    sizes = workspace.save(
        "sizes", texts.selectExpr("key.*", "bigint(length(data)) AS end")
    )
    duplicate_groups = sizes.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    duplicate_groups = workspace.save("copied", duplicate_groups.filter("n > 1"))
    duplicates = left_join_lookup(
        sizes, duplicate_groups, "digest", spread_by="doc_id"
    ).filter("doc_id > first")
    return duplicates.selectExpr(
        "struct(doc_id, digest) AS key", "0L AS start", "end"
    ).distinct()


def _pack_text_blocks(texts: DataFrame, min_bytes: int, block_bytes: int) -> DataFrame:
    """Pack text segments into numbered blocks in document order, with a separator byte after each.

    Segments of a text overlap just enough that each substring of `min_bytes` is in exactly one.
    """

    def fill_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list, bytearray]]:
        segments = []
        data = bytearray()
        previous_key = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            offset = 0
            text = row["data"] if row["key"] != previous_key else b""
            while len(text) - offset >= min_bytes:
                segment = text[offset : offset + block_bytes - len(data) - 1]
                segments.append((row["key"], offset, len(segment)))
                data += segment + b"\0"
                offset += len(segment) - min_bytes + 1
                if block_bytes - len(data) <= min_bytes:
                    yield segments, data
                    segments, data = [], bytearray()
            previous_key = row["key"]
        if segments:
            yield segments, data

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << TASK_BLOCK_BITS
        for block_id, (segments, data) in enumerate(
            fill_blocks(batches), first_block_id
        ):
            segments = pa.array([segments], pa.list_(_SEGMENT_TYPE))
            columns = [[block_id], segments, [len(data)], [zstandard.compress(data, 1)]]
            yield pa.record_batch(columns, ["block", "strips", "size", "data"])

    segments_ddl = f"array<struct<key: {_KEY_DDL}, offset: long, size: long>>"
    ddl = f"block long, strips {segments_ddl}, size long, data binary"
    sorted_texts = texts.repartitionByRange("key.doc_id").sortWithinPartitions(
        "key.doc_id", "key"
    )
    return sorted_texts.mapInArrow(serialize_blocks, ddl)


def _find_candidate_ranges(
    blocks: DataFrame, min_bytes: int, block_bytes: int, workspace: Workspace
) -> DataFrame:
    """Prune each block to the byte ranges (`starts`, `sizes`) that could contain a duplicate."""
    anchor_bytes = (min_bytes + 8) // 2
    n_anchors = _total_size(blocks) * 2 // (anchor_bytes - 7)
    exchange = Exchange.sized_for(n_anchors, block_bytes, ranked=False)

    def send_anchors(row: dict) -> pa.Table:
        words = _sliding_uint64_view(zstandard.decompress(row["data"]))
        anchors = _find_syncmers(words, anchor_bytes)
        digest = np.zeros(len(anchors), np.uint64)
        for offset in (*range(0, anchor_bytes - 8, 8), anchor_bytes - 8):
            digest = hash_combine(digest, words[anchors + offset])
        positions = anchors + (row["block"] << BLOCK_BITS)
        return exchange.send(positions, digest.view(np.int64), 0 * anchors)

    def prune_block(key: tuple, block: pa.Table, rank_packets: pa.Table) -> pa.Table:
        data = zstandard.decompress(block["data"][0].as_py())
        anchors = _find_syncmers(_sliding_uint64_view(data), anchor_bytes)
        ranks = read_ranks(key[0].as_py(), rank_packets)
        unique_anchors = anchors[
            (anchors >= len(ranks)) | (ranks.take(anchors, mode="clip") < 0)
        ]
        separators = lengths_to_offsets(np.add(block["sizes"][0].as_py(), 1)) - 1
        # Exclude start positions whose substring would contain a full unique anchor or a separator.
        excluded_starts = (
            np.concatenate([unique_anchors + anchor_bytes, separators + 1]) - min_bytes
        )
        order = np.argsort(excluded_starts, kind="stable")
        excluded = _merge_intervals(
            excluded_starts[order],
            np.concatenate([unique_anchors, separators])[order] + 1,
        )
        starts, ends = _merge_intervals(
            excluded[1][:-1], excluded[0][1:] + min_bytes - 1
        )
        candidate_data = b"".join(
            data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        columns = [
            [starts],
            [ends - starts],
            [len(candidate_data)],
            [zstandard.compress(candidate_data, 1)],
        ]
        return pa.table(
            [block["block"], *columns], ["block", "starts", "sizes", "size", "data"]
        )

    anchor_packets = _map_blocks_to_packets(
        blocks.select("block", "data"), send_anchors
    )
    anchor_ranks = workspace.save("anchors", exchange.rerank(anchor_packets))
    by_block = blocks.selectExpr("block", "strips.size AS sizes", "data").groupBy(
        "block"
    )
    ddl = "block long, starts array<long>, sizes array<long>, size long, data binary"
    cogrouped = by_block.cogroup(anchor_ranks.groupBy("block"))
    return workspace.save("stretches", cogrouped.applyInArrow(prune_block, ddl))


def _rank_suffixes(
    candidate_ranges: DataFrame, min_bytes: int, block_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return rank packets for the suffixes that share their first `min_bytes` with another."""
    length = math.ceil(min_bytes / 2 ** math.ceil(math.log2(min_bytes / 8)))
    exchange = Exchange.sized_for(
        _total_size(candidate_ranges), block_bytes, ranked=False
    )
    pairs = _map_blocks_to_packets(
        candidate_ranges, partial(_pair_bytes, width=length, exchange=exchange)
    )
    length *= 2
    ranks = workspace.save(f"ranks_{length}", exchange.rerank(pairs))
    while length < min_bytes and (n_remaining := _total_size(ranks)):
        offset = min(length, min_bytes - length)
        exchange = Exchange.sized_for(n_remaining, block_bytes, ranked=True)
        pairs = _pair_shifted_ranks(ranks, offset, min_bytes - length + 1, exchange)
        ranks = workspace.save(f"ranks_{length + offset}", exchange.rerank(pairs))
        workspace.release(f"ranks_{length}")
        length += offset
    return ranks


def _pair_bytes(row: dict, width: int, exchange: Exchange) -> pa.Table:
    """Pair the `width` bytes at each candidate position in a block with the next `width` bytes."""
    starts = np.array(row["starts"], np.int64)
    sizes = np.array(row["sizes"], np.int64)
    ranks = (
        _sliding_uint64_view(zstandard.decompress(row["data"]))
        << np.uint64(64 - 8 * width)
    ).view(np.int64)
    indices = concat_ranges(lengths_to_offsets(sizes)[:-1], sizes - 2 * width + 1)
    positions = concat_ranges(
        starts + (row["block"] << BLOCK_BITS), sizes - 2 * width + 1
    )
    return exchange.send(positions, ranks[indices], ranks[indices + width])


def _pair_shifted_ranks(
    ranks: DataFrame, offset: int, min_run_length: int, exchange: Exchange
) -> DataFrame:
    """Pair each rank with the rank `offset` positions later.

    A duplicate requires `min_run_length` consecutive non-unique ranks, so shorter runs are dropped.
    """

    def pair_block_ranks(rank_packets: pa.Table) -> pa.Table:
        block_id = rank_packets["block"][0].as_py()
        block_ranks = read_ranks(block_id, rank_packets)
        boundaries = np.flatnonzero(
            np.diff(block_ranks >= 0, prepend=False, append=False)
        )
        starts = boundaries[::2]
        sizes = boundaries[1::2] - boundaries[::2]
        indices = concat_ranges(
            starts[sizes >= min_run_length], sizes[sizes >= min_run_length] - offset
        )
        positions = indices + (block_id << BLOCK_BITS)
        return exchange.send(
            positions, block_ranks[indices], block_ranks[indices + offset]
        )

    return ranks.groupBy("block").applyInArrow(pair_block_ranks, PACKETS_DDL)


def _find_duplicate_spans(
    segments: DataFrame, ranks: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the byte spans covered by suffixes that are not the first occurrence of their rank."""

    def find_block_spans(
        key: tuple, block: pa.Table, rank_packets: pa.Table
    ) -> pa.Table:
        block_ranks = read_ranks(key[0].as_py(), rank_packets)
        indices = np.flatnonzero(block_ranks >= 0)
        indices = indices[
            block_ranks[indices] < indices + (key[0].as_py() << BLOCK_BITS)
        ]
        starts, ends = _merge_intervals(indices, indices + min_bytes)
        keys, offsets, sizes = block["strips"][0].values.flatten()
        segment_starts = lengths_to_offsets(sizes.to_numpy() + 1)
        segment_idx = np.searchsorted(segment_starts, starts, "right") - 1
        shift = offsets.to_numpy()[segment_idx] - segment_starts[segment_idx]
        keys = keys.take(segment_idx).cast(_KEY_TYPE)
        return pa.table({"key": keys, "start": starts + shift, "end": ends + shift})

    by_block = segments.groupBy("block").cogroup(ranks.groupBy("block"))
    return by_block.applyInArrow(
        find_block_spans, f"key {_KEY_DDL}, start long, end long"
    )


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's spans in order, merging any that overlap or touch across segments."""
    starts = "filter(runs, (run, i) -> i = 0 OR run.start > runs[i - 1].end)"
    ends = "filter(runs, (run, i) -> i = size(runs) - 1 OR run.end < runs[i + 1].start)"
    merged = f"zip_with({starts}, {ends}, (a, b) -> named_struct('start', a.start, 'end', b.end))"
    runs = spans.groupBy("key").agg(
        F.expr("sort_array(collect_list(struct(start, end))) AS runs")
    )
    return runs.selectExpr("key", f"{merged} AS spans")


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return `data` with the given byte spans removed."""

    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    # Binding the text as a lambda argument converts it to bytes once instead of once per gap.
    return F.array_join(F.transform(F.array(data), extract_gaps)[0], "").cast("binary")


def _map_blocks_to_packets(
    blocks: DataFrame, build_packets: Callable[[dict], pa.Table]
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield from build_packets(row).to_batches()

    return blocks.mapInArrow(map_partition, PACKETS_DDL)


def _total_size(df: DataFrame) -> int:
    return df.selectExpr("nvl(sum(size), 0)").first()[0]


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a uint64. The elements overlap in memory."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def _find_syncmers(words: np.ndarray, anchor_bytes: int) -> np.ndarray:
    """Return the start offsets of windows whose minimum eight-byte hash is their first or last.

    These are Edgar's closed syncmers (2021): any `2 * anchor_bytes - 8` bytes contain a full one.
    """
    hashes = (words[:-7] * GOLDEN_RATIO_64).view("<u4")[1::2].copy()
    rolling_min = hashes
    covered = 1
    window_size = anchor_bytes - 7
    while covered < window_size:
        step = min(covered, window_size - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    return np.flatnonzero(
        (rolling_min == hashes[: len(rolling_min)])
        | (rolling_min == hashes[window_size - 1 :])
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_interval], max_ends[np.roll(is_new_interval, -1)]
