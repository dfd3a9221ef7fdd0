"""Test URL rules against a reference implementation, and the classifier on unseen hosts."""

import itertools
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordermart.llm import jobs
from ordermart.llm.url_filter import filter_urls, segment_name
from tests.llm.corpus import read_table_rows
from tests.support import make_df, collect_records, collect_rows

COUNTS_DDL = "word string, count long"


def reference_url_match(url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        rule
        for rule in jobs.URL_RULES
        if f".{host}".endswith("." + rule.split("/")[0])
        and path.startswith(rule[rule.index("/") :])
    ]
    return host, path, max(matching_rules, key=len, default=None)


def test_rules_take_precedence_and_classifier_blocks_only_abusive_hosts(
    spark, sample_dir
):
    urls = dict(read_table_rows(sample_dir, "pages", "page_id", "url"))
    rows = collect_rows(jobs.url_verdicts(spark, sample_dir))
    assert len(rows) == len(urls)
    for page_id, host, path, rule, verdict, _ in rows:
        assert (host, path, rule) == reference_url_match(urls[page_id])
        assert verdict == jobs.URL_RULES.get(rule, "block" if "-" in host else "allow")


def test_handles_edge_case_urls(spark):
    urls = [
        *(None, "", "example.org/es/", "://", "http://example.org", "http://ORG/"),
        *("HTTP://A.Example.ORG/es/x?u=http://b.com/de/", "http://notexample.org/es/"),
        *(
            "http://example.org/en/19#/es/",
            "http://example.org/EN/1",
            "http://Ä.com/de/\n",
        ),
        *("http://a.com:80/de/", "http://a.com?/de/", "http://10.0.0.1/7"),
        *["http://freecasino.example.net/"] * 2,
        "http://" + "long" * 5000 + ".com/fr/",
    ]
    ddl = "url string, host int, word int, block_score int"
    pages = make_df(spark, ddl, [(url, 1, 2, 3) for url in urls])
    rows = collect_records(
        filter_urls(pages, jobs.URL_RULES, make_df(spark, COUNTS_DDL, [("free", 3)]))
    )
    assert sorted(str(row["url"]) for row in rows) == sorted(map(str, urls))
    for row in rows:
        assert (row["host"], row["path"], row["rule"], row["word"]) == (
            *reference_url_match(row["url"]),
            2,
        )
        assert "".join(row["url_words"]) == row["url_names"].replace(" ", "")
        classifier_verdict = "block" if "casino" in row["url_words"] else "allow"
        assert row["verdict"] == jobs.URL_RULES.get(row["rule"], classifier_verdict)
        assert ("casino" in row["url_words"]) == ("casino" in row["host"])


def test_unseen_concatenations_are_classified_by_their_words(spark):
    abusive_words = ["cheap", "meds", "lucky", "slots", "cash", "prize"]
    benign_words = ["city", "news", "home", "garden", "book", "club"]
    labelled = [
        (f"https://{first}{second}.example/", words is abusive_words)
        for words in (abusive_words, benign_words)
        for first, second in itertools.permutations(words, 2)
    ]
    train_df, test_df = (
        make_df(spark, "url string, blocked boolean", labelled[i::2]) for i in (0, 1)
    )
    counts = make_df(
        spark,
        COUNTS_DDL,
        [(word, 5) for word in [*abusive_words, *benign_words, "example"]],
    )
    for row in collect_records(filter_urls(test_df, {}, counts, train_df)):
        assert len(row["url_words"]) == 3
        assert (row["verdict"] == "block") == row["blocked"]


def test_empty_tables(spark):
    pages = make_df(spark, "url string", [])
    counts = make_df(spark, COUNTS_DDL, [])
    assert collect_rows(filter_urls(pages, jobs.URL_RULES, counts)) == []


@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", max_size=3), st.integers(1, 50)),
)
def test_segmentation_has_maximum_likelihood(name, counts):
    def likelihood(words):
        return math.prod(counts.get(word, 0.1 ** len(word)) / 1000 for word in words)

    positions = range(1, len(name))
    splits = [
        (0, *c, len(name))
        for n in range(len(name))
        for c in itertools.combinations(positions, n)
    ]
    max_likelihood = max(
        likelihood(name[a:b] for a, b in itertools.pairwise(split)) for split in splits
    )
    words = segment_name(name, counts, 999)
    assert "".join(words) == name and likelihood(words) == pytest.approx(
        max_likelihood, rel=1e-9, abs=0
    )
