"""Mix sources to target weights in fixed-length word blocks, without running Python on executors.

Each source's documents are shuffled, concatenated and split into blocks. Every output shard
samples a block count for each source. A source's draws are numbered across shards, and a
pseudorandom permutation maps each draw number to the block to join, so blocks are sampled without
replacement within each epoch.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.workspace import Workspace, broadcast_if_small
from ordermart.operators.ordered import with_exclusive_running_total
from ordermart.sources.storage import snapshot

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Approximate maximum documents per partition when computing a source's running total.
DOCUMENTS_PER_PARTITION = 1_000_000
MIN_PARTITIONS = 256
DRAWS_PER_TASK = 500_000
SHUFFLE_ROUNDS = 48
# Number of equal-width `ticket` bins in the range join between draws and sources.
TICKET_RANGES = 4096
_SOURCE_ORDER_WINDOW = "OVER (ORDER BY source NULLS LAST)"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that references words by offset and stores no text.

    `documents` has one row per input row: `doc_id`, `source`, `size`, `source_size`, `target`.
    `pieces` has one row per document span in a sampled block: the block's `shard` and `slot`, the
    number of completed passes over its source (`epoch`), and the span's zero-based `first_word`
    and `n_words`. The two join on `source_no` and `offset`.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its sampled word count (`taken`), including repeats."""
        counts = self.pieces.groupBy("source_no", "offset", "size")
        counts = counts.agg(F.expr("sum(n_words) AS taken"))
        return self.documents.join(
            counts, ["source_no", "offset", "size"], "left"
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the training sequences: `shard`, `slot`, `source` and the block's `words`."""
        spans = self.pieces.groupBy("row_key").agg(
            F.expr(
                "collect_list(struct(shard, slot, offset, first_word, n_words)) AS stretches"
            )
        )
        span_words = "slice(words, s.first_word + 1, s.n_words)"
        span_struct = f"struct(s.shard, s.slot, s.offset, {span_words} AS words)"
        return (
            _deduplicate_by_row_key(docs.select("doc_id", "source", "text"))
            .join(spans, "row_key")
            .withColumn(
                "words", F.regexp_extract_all("row.text", F.lit(WORD_PATTERN), 0)
            )
            .selectExpr(
                "row.source", f"inline(transform(stretches, s -> {span_struct}))"
            )
            .groupBy("shard", "slot", "source")
            .agg(
                F.expr(
                    "flatten(sort_array(collect_list(struct(offset, words))).words) AS words"
                )
            )
        )

    def taken_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs` once for every epoch that samples from it.

        If an epoch samples only some of a document's blocks, `text` contains only those words.
        """
        epoch_spans = self.pieces.groupBy("row_key", "offset", "epoch", "size").agg(
            F.expr("sum(n_words) = size AS whole"),
            F.expr(
                "sort_array(collect_list(struct(first_word, n_words))) AS stretches"
            ),
        )
        words_with_spaces = F.regexp_extract_all(
            "row.text", F.lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0
        )

        def concat_spans(words: Column) -> Column:
            spans = F.transform(
                "stretches", lambda s: F.slice(words, s.first_word + 1, s.n_words)
            )
            return F.array_join(F.flatten(spans), "")

        # Pass the words as a lambda argument so the text is split once instead of once per span.
        partial_text = F.transform(F.array(words_with_spaces), concat_spans)[0]
        text = F.when(F.col("whole"), F.col("row.text")).otherwise(partial_text)
        sampled = _deduplicate_by_row_key(docs).join(epoch_spans, "row_key")
        return sampled.select(F.col("row").withField("text", text).alias("row")).select(
            "row.*"
        )


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` by repeating `cycle` over the sorted sources, nulls last."""
    index = F.expr(f"int((row_number() {_SOURCE_ORDER_WINDOW} - 1) % {len(cycle)})")
    return (
        docs.select("source").distinct().withColumn("weight", F.lit(list(cycle))[index])
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    max_epochs: float = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with the same total word count as `docs`, allocated by (`source`, `weight`).

    Each source is capped at `max_epochs` times its word count, and any shortfall is redistributed
    to the others. Targets are met to the nearest word: a source's last block is partial and its
    last draw is truncated. The result is deterministic for the same rows and seed.

    Null is treated as a regular source. Sources without a positive, finite weight are not sampled.
    Null or blank text has size 0 and is never sampled. Duplicate rows and rows with a null id each
    count as a document. Other columns are ignored, and empty input produces an empty mix.
    """
    size = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    with Workspace(docs.sparkSession, "mixing") as workspace:
        doc_sizes = workspace.save(
            "sized", docs.select("doc_id", "source", size, _row_key())
        )
        sources = snapshot(
            _compute_source_targets(doc_sizes, weights, max_epochs, block_words)
        )
        totals = sources.selectExpr(
            "count(*)", "sum(n_documents)", "sum(n_draws)"
        ).first()
        n_sources, n_documents, n_draws = (total or 0 for total in totals)
        sources = broadcast_if_small(sources, n_sources * len(sources.columns))
        documents = snapshot(
            _assign_document_offsets(doc_sizes, sources, n_documents, seed)
        )

    counts = _sample_block_counts(sources, n_draws, shard_blocks, seed)
    # Repartition explicitly: these few rows explode into many, so Spark would use too few tasks.
    n_tasks = max(
        n_draws // DRAWS_PER_TASK, docs.sparkSession.sparkContext.defaultParallelism
    )
    blocks = _sample_blocks(counts.repartition(n_tasks, "shard"), block_words, seed)
    return MixPlan(documents, _join_documents_to_blocks(documents, blocks, block_words))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of [0, `size`) determined by `key`.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which supports any size.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        should_swap = F.xxhash64(key, round_no, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


def _row_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("digest")).alias(
        "row_key"
    )


def _deduplicate_by_row_key(docs: DataFrame) -> DataFrame:
    """Return one record per `row_key`, with all input columns in a `row` struct."""
    return docs.select(_row_key(), F.struct("*").alias("row")).dropDuplicates(
        ["row_key"]
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, max_epochs: float, block_words: int
) -> DataFrame:
    """Compute each source's `target` word count and the blocks needed to reach it (`n_draws`)."""
    sizes = doc_sizes.selectExpr("source", "size", "double(0) AS weight")
    # Spark orders NaN above infinity, so this filter excludes both.
    weights = weights.select("source", "weight").filter("weight < double('Infinity')")
    sources = (
        sizes.unionByName(weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.expr("count(size) AS n_documents"),
            F.expr("sum(size) AS source_size"),
            F.expr("max(weight) AS weight"),
        )
        .filter("n_documents > 0")
        .withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    # Water-filling: sources reach their cap in this order. Each row assumes only earlier sources
    # are capped. A wrong assumption underestimates words per unit weight, so the max is correct.
    cap_order = "struct(weight = 0, try_divide(cap, weight), source)"
    capped_words = f"(sum(cap) OVER (ORDER BY {cap_order}) - cap)"
    uncapped_weight = f"sum(weight) OVER (ORDER BY {cap_order} DESC)"
    words_per_weight = (
        f"try_divide(sum(source_size) OVER () - {capped_words}, {uncapped_weight})"
    )
    full_epochs = "quota DIV greatest(source_size, 1)"
    return (
        sources.withColumn("level", F.expr(words_per_weight))
        .selectExpr(
            "source",
            f"row_number() {_SOURCE_ORDER_WINDOW} AS source_no",
            "n_documents",
            "source_size",
            "least(cap, weight * nvl(max(level) OVER (), 0)) AS target",
            "bigint(round(target)) AS quota",
            f"ceil(source_size / {block_words}) AS n_blocks",
        )
        .withColumn("rest", F.expr("quota % greatest(source_size, 1)"))
        .withColumn(
            "n_draws",
            F.expr(f"({full_epochs}) * n_blocks + ceil(rest / {block_words})"),
        )
        .withColumn(
            "first_ticket", F.expr(f"sum(n_draws) {_SOURCE_ORDER_WINDOW} - n_draws")
        )
        .drop("rest")
    )


def _assign_document_offsets(
    doc_sizes: DataFrame, sources: DataFrame, n_documents: int, seed: int
) -> DataFrame:
    """Add the `offset` of each document's first word within its shuffled source."""
    n_partitions = max(MIN_PARTITIONS, n_documents // DOCUMENTS_PER_PARTITION)
    source_lookup = sources.selectExpr(
        "source AS name", "source_no", "source_size", "target"
    )
    shuffled = (
        doc_sizes.join(source_lookup, F.expr("source <=> name"))
        .withColumn("turn", F.xxhash64("row_key", F.lit(seed)))
        .drop("name")
    )
    order_by = "turn, row_key"
    partition = f"pmod(turn, {n_partitions})"
    return with_exclusive_running_total(
        shuffled, "offset", "size", ["source_no"], order_by, partition
    ).drop("turn")


def _sample_block_counts(
    sources: DataFrame, n_draws: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample a block `count` per shard and source, with the running total over earlier shards.

    Each shard slot draws a uniform random `ticket`, and each source owns one ticket per required
    block, so a shard's counts are multinomial. Draws beyond a source's quota are dropped, and a
    final shard makes up any shortfall.
    """
    full_shards = n_draws // shard_blocks
    bin_width = n_draws // TICKET_RANGES + 1
    draws = sources.sparkSession.range(full_shards * shard_blocks).selectExpr(
        f"id DIV {shard_blocks} AS shard",
        f"pmod(xxhash64(id, {seed}), {max(n_draws, 1)}) AS ticket",
        f"ticket DIV {bin_width} AS range",
    )
    bins = f"sequence(first_ticket DIV {bin_width}, (first_ticket + n_draws - 1) DIV {bin_width})"
    source_bins = sources.filter("n_draws > 0").withColumn(
        "range", F.expr(f"explode({bins})")
    )
    source_cols = ["source_no", "source_size", "quota", "n_blocks", "n_draws"]
    counts = (
        draws.join(source_bins, "range")
        .filter("ticket - first_ticket BETWEEN 0 AND n_draws - 1")
        .groupBy("shard", *source_cols)
        .count()
        .unionByName(
            sources.selectExpr(
                f"{full_shards} AS shard", *source_cols, "n_draws AS count"
            )
        )
    )
    cumulative = with_exclusive_running_total(
        counts, "earlier", "count", ["source_no"], "shard", "shard DIV 65536"
    )
    within_quota = cumulative.filter("earlier < n_draws")
    return within_quota.withColumn("count", F.expr("least(count, n_draws - earlier)"))


def _sample_blocks(counts: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return one row per slot, with its sampled `block` and word range from `start` to `end`."""
    draws = counts.selectExpr(
        "*", "explode(sequence(earlier, earlier + count - 1)) AS draw"
    )
    draws = draws.selectExpr(
        "*", "draw DIV n_blocks AS epoch", "draw % n_blocks AS turn"
    )
    # Keep a source's partial block last, so the draw number determines the words already sampled.
    index = F.col("turn")
    full_blocks = F.expr(f"source_size DIV {block_words}")
    permuted = permute_index(
        index, full_blocks, F.xxhash64("source_no", "epoch", F.lit(seed))
    )
    remaining_words = f"quota - epoch * source_size - turn * {block_words}"
    slot_order = f"xxhash64(source_no, draw, {seed}), source_no, draw"
    return draws.withColumn(
        "block", F.when(index < full_blocks, permuted).otherwise(index)
    ).selectExpr(
        "shard",
        f"row_number() OVER (PARTITION BY shard ORDER BY {slot_order}) - 1 AS slot",
        "source_no",
        "epoch",
        "block",
        f"block * {block_words} AS start",
        f"block * {block_words} + least({block_words}, {remaining_words}) AS end",
    )


def _join_documents_to_blocks(
    documents: DataFrame, blocks: DataFrame, block_words: int
) -> DataFrame:
    block_ids = (
        f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
    )
    return (
        documents.filter("size > 0")
        .withColumn("block", F.expr(f"explode({block_ids})"))
        .join(blocks, ["source_no", "block"])
        .filter("offset < end")
        .selectExpr(
            *(
                "shard",
                "slot",
                "epoch",
                "source_no",
                "offset",
                "size",
                "row_key",
                "doc_id",
            ),
            "int(greatest(start - offset, 0)) AS first_word",
            "int(least(end, offset + size) - greatest(start, offset)) AS n_words",
        )
    )
