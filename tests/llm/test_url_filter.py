"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpora import TextGenerator, collect_sorted, frame
from wedgework.llm.queries import URL_RULES
from wedgework.llm.url_filter import HOLDOUT_MODULUS, Rule, filter_urls, score_urls

PAGES_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string())])


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.COM/en/x?q=/fr/",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/#a",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://net/es/http://b.com/", "net", "/es/http://b.com/", "net/es/", "block"),
        ("http://É.net/fr/\nx", "É.net", "/fr/\nx", "net/fr/", "block"),
        ("http://example.com?/en/", "example.com", "", None, None),
        ("http://example.com:80/", "example.com:80", "/", None, None),
        ("http://a.org/" + "x" * 100_000, "a.org", "/" + "x" * 100_000, None, None),
        *(
            (url, "", "", None, None)
            for url in (None, None, "", "example.com/en/", "://")
        ),
    ]
    pages = frame(spark, enumerate(case[0] for case in cases), PAGES_SCHEMA)
    pages = pages.selectExpr("*", "1 AS key", "2 AS label", "3 AS row", "4 AS Verdict")
    rows = collect_sorted(filter_urls(pages, URL_RULES), "page_id")
    for row, (url, host, path, rule, verdict) in zip(rows, cases, strict=True):
        assert (row["url"], row["host"], row["path"], row["rule"]) == (
            url,
            host,
            path,
            rule,
        )
        assert row["verdict"] in ([verdict] if verdict else ["allow", "block"])
        assert (row["key"], row["label"], row["row"]) == (
            1,
            2,
            3,
        ) and "Verdict" not in row


def test_scores_match_reference_witten_bell_model(either):
    generator, order = TextGenerator(vocabulary=30), 3
    labels = ["allow", "block", None]
    rows = [
        (n, "/".join(generator.words(n % 5)), labels[n % 3], n % 7 == 0)
        for n in range(60)
    ]

    def extract_ngrams(url: str) -> list[tuple[str, str]]:
        padded = "\x02" * order + url + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts = defaultdict(Counter)
    for _, url, label, held_out in rows:
        for context, character in [] if held_out else extract_ngrams(url):
            for start in range(order + 1):
                counts[label, context[start:]][character] += 1

    def estimate_prob(label: str, context: str, character: str) -> float:
        backoff_prob = (
            estimate_prob(label, context[1:], character) if context else 1 / 0x110000
        )
        char_counts = counts[label, context]
        return (
            (char_counts[character] + len(char_counts) * backoff_prob)
            / (char_counts.total() + len(char_counts))
            if char_counts
            else backoff_prob
        )

    urls = either.createDataFrame(
        rows, "key long, url string, label string, held_out boolean"
    )
    for actual, (_, url, _, _) in zip(
        collect_sorted(score_urls(urls, order), "key"), rows, strict=True
    ):
        log_ratios = [
            math.log(estimate_prob("block", *ngram) / estimate_prob("allow", *ngram))
            for ngram in extract_ngrams(url)
        ]
        assert actual["score"] == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-8
        )


def test_unmatched_urls_are_classified_like_similar_labeled_urls(spark):
    generators = {
        "allow": TextGenerator(1, vocabulary=60),
        "block": TextGenerator(2, vocabulary=60),
    }
    urls = [
        (f"http://{host}/{'-'.join(generator.words(5))}", verdict)
        for verdict, generator in generators.items()
        for host in [f"{verdict[0]}.test"] * 400 + ["c.test"] * 100
    ]
    pages = frame(spark, enumerate(url for url, _ in urls), PAGES_SCHEMA)
    rows = collect_sorted(
        filter_urls(pages, [Rule("allow", "a.test"), Rule("block", "b.test")]),
        "page_id",
    )
    is_correct = [
        row["verdict"] == verdict
        for row, (_, verdict) in zip(rows, urls)
        if not row["rule"]
    ]
    assert len(is_correct) == 200 and sum(is_correct) >= 196


@pytest.mark.parametrize(("false_blocks", "is_midway"), [(0.02, False), (0.6, True)])
def test_cutoff_matches_reference_on_held_out_urls(spark, false_blocks, is_midway):
    """Allowed and blocked URLs are similar enough that their score distributions overlap."""
    generator = TextGenerator()
    rules = [Rule("allow", "a.test"), Rule("block", "b.test")]
    urls = [
        f"http://{'ab'[n % 2]}.test/{'-'.join(generator.words(8))}" for n in range(700)
    ]
    pages = frame(spark, enumerate(urls), PAGES_SCHEMA).selectExpr(
        "*", "xxhash64(url) AS lot"
    )
    rows = collect_sorted(
        filter_urls(pages, rules, false_blocks=false_blocks), "page_id"
    )
    held_out = [row for row in rows if row["lot"] % HOLDOUT_MODULUS == 0]
    allow_scores, block_scores = (
        sorted(row["score"] for row in held_out if row["verdict"] == rule.verdict)
        for rule in rules
    )
    midpoint = (
        sum(allow_scores) / len(allow_scores) + sum(block_scores) / len(block_scores)
    ) / 2
    min_cutoff = (
        math.ceil(
            1000 * allow_scores[math.ceil((1 - false_blocks) * len(allow_scores)) - 1]
        )
        / 1000
    )
    assert rows[0]["cutoff"] == pytest.approx(max(midpoint, min_cutoff))
    assert (midpoint > min_cutoff) == is_midway


@pytest.mark.parametrize("step", [1, -1])
def test_first_rule_takes_precedence_when_lengths_tie(spark, step):
    rules = [Rule("allow", "a.test", "/xy"), Rule("block", "w.a.test", "/")][::step]
    [row] = filter_urls(
        frame(spark, [(0, "http://w.a.test/xyz")], PAGES_SCHEMA), rules
    ).collect()
    assert (row.rule, row.verdict) == (rules[0].host + rules[0].path, rules[0].verdict)


@pytest.mark.parametrize("rows", [[], [(1, "http://a.org/")]])
def test_allows_all_urls_without_training_examples(spark, rows):
    verdicts_df = filter_urls(frame(spark, rows, PAGES_SCHEMA), [])
    assert verdicts_df.select("verdict", "cutoff").collect() == [("allow", None)] * len(
        rows
    )
