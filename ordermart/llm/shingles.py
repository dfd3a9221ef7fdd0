"""Word shingling and candidate generation for the set similarity join.

If two sets have Jaccard similarity `t`, each shares at least a fraction `t` of its shingles with
the other. The filters here rely only on that bound, so they produce no false negatives. They do
not verify that candidates actually match.
"""

from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import hash_combine, make_scalar_udf
from ordermart.llm.workspace import Workspace, broadcast_if_small
from ordermart.operators.joins import left_join_lookup

# The initial prefix covers the fraction of a set that a match may lack, plus this margin.
PREFIX_MARGIN = 0.1


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Return the distinct hashes of the text's `width`-word shingles, in ascending order."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
    )
    width = min(width, len(word_hashes)) or 1
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        hashes = hash_combine(hashes, word_hashes[offset : offset + len(hashes)])
    hashes.sort()
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def row_key() -> Column:
    """Return a composite key of `doc_id` and text hash that distinguishes rows with the same id."""
    fields = [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("version"),
    ]
    return F.struct(*fields).alias("row_key")


def build_shingle_profiles(
    docs: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Compute each row's shingle set `size`, `digest` and `lowest` hashes below a fixed cutoff."""
    cutoff = np.uint64(min(int((1 - similarity + PREFIX_MARGIN) * 2**64), 2**64 - 1))

    def build_profile(text: bytes | None) -> tuple:
        hashes = shingle_hashes(text, width)
        prefix = hashes[: hashes.searchsorted(cutoff)].view(np.int64)
        return len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), prefix

    profile_udf = make_scalar_udf(
        build_profile, "struct<size: long, digest: binary, lowest: array<long>>"
    )
    return docs.select(row_key(), profile_udf(_text_bytes()).alias("set")).select(
        F.monotonically_increasing_id().alias("row_no"), "row_key", "set.*"
    )


def assign_set_representatives(profiles: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign each row the `set_no` and `representative_id` of the first row with the same set."""
    df = profiles.drop("lowest")
    by_digest = df.filter("size > 0").groupBy("digest")
    duplicate_groups = by_digest.agg(
        F.expr("min(struct(row_key, row_no)) AS first"), F.expr("count(*) AS n")
    )
    duplicate_groups = workspace.save("copied", duplicate_groups.filter("n > 1"))
    return left_join_lookup(
        df, duplicate_groups, "digest", spread_by="row_no"
    ).selectExpr(
        "row_no",
        "row_key",
        "size",
        "nvl(first.row_no, row_no) AS set_no",
        "nvl(first.row_key, row_key).doc_id AS representative_id",
    )


def find_candidate_sets(
    docs: DataFrame,
    profiles: DataFrame,
    assignments: DataFrame,
    width: int,
    similarity: Fraction,
    workspace: Workspace,
) -> DataFrame:
    """Return the full `shingles` of each distinct set, unless too many are unique for a match."""
    duplicates = assignments.filter("row_no != set_no").select("row_no")
    distinct_profiles = profiles.join(
        broadcast_if_small(duplicates, duplicates.count()), "row_no", "anti"
    )
    unique_shingle_counts = (
        distinct_profiles.selectExpr("row_no", "explode(lowest) AS shingle")
        .groupBy("shingle")
        .agg(F.expr("min(row_no) AS row_no"), F.expr("count(*) AS holders"))
        .filter("holders = 1")
        .groupBy("row_no")
        .agg(F.expr("count(*) AS private"))
    )
    candidates = assignments.filter("row_no = set_no AND size > 0").join(
        unique_shingle_counts, "row_no", "left"
    )
    candidates = candidates.filter(
        f"nvl(private, 0) <= {_max_missing_shingles_sql(similarity)}"
    )
    candidates = workspace.save(
        "wanted", candidates.select("row_key", "set_no", "size")
    )

    texts = docs.select(row_key(), _text_bytes().alias("text"))
    texts = texts.join(
        broadcast_if_small(candidates, 4 * candidates.count()), "row_key"
    )
    shingles_udf = make_scalar_udf(
        lambda text: shingle_hashes(text, width).view(np.int64), "array<long>"
    )
    sets = texts.dropDuplicates(["set_no"]).withColumn("shingles", shingles_udf("text"))
    return workspace.save("sets", sets.select("set_no", "size", "shingles"))


def assign_initial_regions(
    sets: DataFrame, similarity: Fraction, workspace: Workspace
) -> DataFrame:
    """Return (`region`, `set_no`, `size`) rows such that any two matching sets share a region.

    Uses prefix filtering: with shingles ordered by ascending frequency, matching sets share at
    least one prefix shingle. Each set is assigned to the regions of its prefix shingles, and a
    shingle's region is the smallest `set_no` that contains it.
    """
    postings = sets.selectExpr("set_no", "explode(shingles) AS shingle")
    shared_shingles = postings.groupBy("shingle").agg(
        F.expr("count(*) AS holders"), F.expr("min(set_no) AS region")
    )
    # Materializing this side forces a new shuffle, which lets Spark split skewed join keys.
    shared_shingles = workspace.save("shared", shared_shingles.filter("holders > 1"))
    # Unique shingles sort first, so it is enough to count the shared ones from most frequent down.
    suffix_size_sql = (
        "sum(count) OVER (PARTITION BY set_no ORDER BY holders DESC, region DESC)"
    )
    return (
        postings.join(shared_shingles, "shingle")
        .groupBy("set_no", "holders", "region")
        .count()
        .join(sets.select("set_no", "size"), "set_no")
        .withColumn("rarer", F.expr(f"size - {suffix_size_sql}"))
        .filter(f"rarer <= {_max_missing_shingles_sql(similarity)}")
        .select("region", "set_no", "size")
        .distinct()
    )


def _max_missing_shingles_sql(similarity: Fraction) -> str:
    """Return SQL for the maximum number of a set's shingles that a matching set may lack."""
    return f"size * {similarity.denominator - similarity.numerator} DIV {similarity.denominator}"


def _text_bytes() -> Column:
    return F.col("text").cast("string").cast("binary")
