"""URL filtering by explicit allow/block rules, falling back to a classifier on the host and path.

Names such as `cheappills` are segmented into their most likely words under a unigram model, and a
multinomial naive Bayes classifier scores those words. Word counts and weights are joined as
DataFrames, so neither has to fit on one machine.
"""

import math
import string
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.llm.batches import make_scalar_udf, sanitize_utf8
from ordermart.llm.workspace import Workspace
from ordermart.operators.joins import left_join_lookup
from ordermart.sources.inputs import create_local_dataframe
from ordermart.sources.storage import snapshot

# Keywords that indicate adult, gambling, pharmacy, advertising and scam sites.
ABUSE_WORDS = (
    *("adult", "porn", "xxx", "escort"),
    *("casino", "poker", "bets", "betting", "jackpot"),
    *("pills", "viagra"),
    *("ads", "adserver", "clickbait"),
    *("spam", "scam", "phishing", "malware", "warez"),
)
MAX_WORD_LENGTH = 24
# Interpolation weight for smoothing per-class word frequencies with the overall frequencies.
SMOOTHING = 0.1


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    word_counts: DataFrame,
    examples: DataFrame | None = None,
    abuse_words: Sequence[str] = ABUSE_WORDS,
) -> DataFrame:
    """Add `host`, `path`, `url_names`, `url_words`, `block_score`, `rule` and `verdict` per `url`.

    `rules` maps `host/path-prefix` to `allow` or `block`. A rule matches its host and all
    subdomains. The longest matching rule takes precedence, with ties broken by the longer host.
    If no rule matches, a URL is blocked when its `block_score` exceeds 0.5.

    `word_counts`, as returned by `count_words`, is the unigram model for word segmentation. The
    classifier is trained on `examples` (`url`, `blocked`) if given. Otherwise it is trained on the
    pages themselves, labelling URLs that contain any of the `abuse_words` as blocked.

    A URL that is null or lacks `://` has an empty host and path. A URL without letters scores 0.
    Duplicate rows each get a verdict but count once in training. Empty input produces empty output,
    and existing columns with the same names as the added ones are overwritten.
    """
    if not set(rules.values()) <= {"allow", "block"}:
        raise ValueError("A rule must say allow or block")
    pages = _with_url_parts(pages)
    urls = pages.select("url_names")
    if examples is not None:
        examples = (
            _with_url_parts(examples).select("url_names", "blocked").dropna().distinct()
        )
        urls = urls.union(examples.select("url_names"))

    with Workspace(pages.sparkSession, "url_filter") as workspace:
        urls = workspace.save("urls", urls.distinct())
        schema = StructType.fromDDL("word string, count bigint")
        seed_counts = create_local_dataframe(
            workspace.spark, schema, [(word, 1) for word in abuse_words]
        )
        counts = (
            word_counts.select(*schema.names)
            .union(seed_counts)
            .groupBy("word")
            .sum("count")
        )
        counts = workspace.save(
            "counts", counts.toDF(*schema.names).filter("count > 0")
        )
        segmented_urls = workspace.save(
            "worded", _with_url_words(urls, counts, workspace)
        )
        if examples is None:
            has_abuse_word = F.exists(
                "url_words", lambda word: word.isin(list(abuse_words))
            )
            labelled_urls = segmented_urls.withColumn("blocked", has_abuse_word)
        else:
            labelled_urls = segmented_urls.join(examples, "url_names")
        scored_urls = snapshot(
            _with_block_scores(segmented_urls, labelled_urls, workspace)
        )

    pages = left_join_lookup(
        pages.drop("url_words", "block_score"), scored_urls, "url_names"
    )
    matched_rule = _match_rule(rules)
    prediction = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return pages.withColumns(
        {"rule": matched_rule[0], "verdict": F.coalesce(matched_rule[1], prediction)}
    )


def count_words(df: DataFrame, text: Column) -> DataFrame:
    """Return the `count` of each lowercased alphabetic `word` in the text."""
    return df.select(F.explode(_tokenize(text)).alias("word")).groupBy("word").count()


def segment_name(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Segment a name into its most likely word sequence using the Viterbi algorithm.

    Relative to a word seen once, an unknown word is penalized by a factor of ten per letter.
    """
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        candidates = []
        for start in range(max(0, end - MAX_WORD_LENGTH), end):
            count = counts.get(name[start:end], 10.0 ** (start - end))
            candidates.append((best[start][0] + math.log((total + 1) / count), start))
        best.append(min(candidates))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _with_url_parts(pages: DataFrame) -> DataFrame:
    extract_part = partial(
        F.regexp_extract, sanitize_utf8("url"), r"://([^/?#]*)([^?#]*)"
    )
    host = F.translate(extract_part(1), string.ascii_uppercase, string.ascii_lowercase)
    names = F.array_join(_tokenize(F.concat("host", "path")), " ")
    return pages.withColumns({"host": host, "path": extract_part(2)}).withColumn(
        "url_names", names
    )


def _match_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest matching rule and its verdict as an array, or null if none matches."""
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        host = rule.partition("/")[0]
        in_domain = (F.col("host") == host.lower()) | F.col("host").endswith(
            f".{host.lower()}"
        )
        is_match = in_domain & F.col("path").startswith(rule.removeprefix(host))
        cases.append(F.when(is_match, F.lit([rule, rules[rule]])))
    return F.coalesce(*cases, F.lit(None).cast("array<string>"))


def _with_url_words(
    urls: DataFrame, counts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add `url_words`, segmenting each distinct name once using the counts of its substrings."""
    total = counts.selectExpr("nvl(sum(count), 1)").first()[0]
    exploded_names = urls.selectExpr(
        "url_names", "posexplode(split(url_names, ' ')) AS (place, name)"
    )
    # Key substrings by a digest of the name, since the name itself may be very long.
    names = workspace.save(
        "names", exploded_names.selectExpr("name", "md5(name) AS digest").distinct()
    )
    windows_sql = f"regexp_extract_all(name, '(?=(.{{1,{MAX_WORD_LENGTH}}})).')"
    substrings = (
        names.selectExpr("digest", f"explode(array_distinct({windows_sql})) AS tail")
        .selectExpr("digest", "tail", "explode(sequence(1, length(tail))) AS size")
        .selectExpr("digest", "left(tail, size) AS word")
    )
    known_words = (
        left_join_lookup(substrings, counts, "word").dropna().groupBy("digest")
    )
    known_words = known_words.agg(F.expr("collect_set(struct(word, count)) AS known"))

    def segment_row(row: dict) -> list[str]:
        counts = {entry["word"]: entry["count"] for entry in row["known"] or ()}
        return segment_name(row["name"], counts, total)

    words = make_scalar_udf(segment_row, "array<string>")(
        F.struct("name", "known")
    ).alias("words")
    segmented_names = workspace.save(
        "split", names.join(known_words, "digest", "left").select("name", words)
    )
    ordered_words_sql = (
        "flatten(array_sort(collect_list(struct(place, words))).words) AS url_words"
    )
    words_by_position = left_join_lookup(
        exploded_names.withColumn("url_names", F.md5("url_names")),
        segmented_names,
        "name",
    )
    words_by_url = words_by_position.groupBy(F.expr("url_names AS digest")).agg(
        F.expr(ordered_words_sql)
    )
    return urls.withColumn("digest", F.md5("url_names")).join(words_by_url, "digest")


def _with_block_scores(
    segmented_urls: DataFrame, labelled_urls: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add `block_score`, the probability of the blocked class under naive Bayes."""
    class_counts = [
        F.expr("count_if(blocked) AS bad"),
        F.expr("count_if(NOT blocked) AS good"),
    ]
    n_blocked_urls, n_allowed_urls = labelled_urls.agg(*class_counts).first()
    # Count each word once per example so that a single very long URL cannot dominate its class.
    word_counts = labelled_urls.selectExpr(
        "blocked", "explode(array_distinct(url_words)) AS word"
    )
    word_counts = workspace.save("uses", word_counts.groupBy("word").agg(*class_counts))
    n_blocked_words, n_allowed_words = (
        max(total or 0, 1)
        for total in word_counts.selectExpr("sum(bad)", "sum(good)").first()
    )

    def estimate_likelihood(column: str, total: int) -> Column:
        overall_frequency = (F.col("bad") + F.col("good")) / (
            n_blocked_words + n_allowed_words
        )
        return (1 - SMOOTHING) * F.col(column) / total + SMOOTHING * overall_frequency

    weight = F.log(
        estimate_likelihood("bad", n_blocked_words)
        / estimate_likelihood("good", n_allowed_words)
    )
    weights = word_counts.select("word", weight.alias("weight"))
    words = segmented_urls.selectExpr("digest", "explode(url_words) AS word")
    weighted_words = left_join_lookup(words, weights, "word")
    # Sum as decimals so that the result does not depend on row order.
    log_likelihood_ratio = F.expr(
        "nvl(double(sum(CAST(weight AS decimal(18, 12)))), 0)"
    )
    log_odds = log_likelihood_ratio + math.log(
        (n_blocked_urls + 1) / (n_allowed_urls + 1)
    )
    scores = weighted_words.groupBy("digest").agg(
        (1 / (1 + F.exp(-log_odds))).alias("block_score")
    )
    return (
        segmented_urls.join(scores, "digest", "left")
        .fillna({"block_score": 0.0})
        .drop("digest")
    )
