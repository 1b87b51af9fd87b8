from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_words,
    collect_sorted,
    documents,
    frame,
)
from wedgework.llm.quality_rules import (
    apply_rules,
    with_binomial_bounds,
    calibrate,
    fails_base_rules,
)

CUTOFFS_SCHEMA = "stratum string, rule string, cutoff double"


def compute_text_stats(text: str | None) -> dict:
    words = ascii_words(text)
    lines = [line for line in (text or "").split("\n") if ascii_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def test_text_stats_match_reference(spark):
    generator = TextGenerator()
    repetitive_generator = TextGenerator(vocabulary=3)
    fillers = [" ".join(f"w{n}" for n in range(count)) for count in (39, 40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(repetitive_generator.text(count) for count in range(3, 60, 4)),
        *(f"a b c d e {filler} a b c d e" for filler in fillers),
        "same\nsame\n\n\n \n \nsame\r\nother\nsame",
        "x " * 50_000,
        generator.text(100_000) + " a b c d e" * 2,
    ]
    docs = documents(spark, texts).withColumn("fails", fails_base_rules(F.col("text")))
    rows = collect_sorted(apply_rules(docs, spark.createDataFrame([], CUTOFFS_SCHEMA)))
    for row, text in zip(rows, texts, strict=True):
        expected = compute_text_stats(text)
        assert {name: row[name] for name in expected} == expected
        assert row["kept"] == (not expected["base_failed"]) == (not row["fails"])


@pytest.mark.parametrize(("risk", "level"), [(0.05, 0.025), (0.5, 1e-6)])
def test_binomial_bounds_match_exact_cdf(spark, risk, level):
    sizes = [0, 1, 19, 20, 71, 72, 500, 1500]
    strata = spark.createDataFrame([(n, n) for n in sizes], "stratum long, trials long")
    bounds = dict(with_binomial_bounds(strata, risk, level).drop("stratum").collect())
    p = Fraction(str(risk))
    for n in sizes:
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        assert bounds.get(n, 0) == sum(
            cumulative_prob <= level for cumulative_prob in accumulate(pmf)
        )


def test_cutoffs_bound_false_rejection_rate_on_unseen_documents(either):
    """Good texts in one language have as many symbols as bad ones in another; the classes overlap."""
    generator = TextGenerator(seed=1)
    symbol_rates = {"en": (0.0, 0.2), None: (0.3, 0.5), "rare": (0.0, 0.5)}
    rows, is_good = [], {}
    for lang, (good_rate, bad_rate) in symbol_rates.items():
        for _ in range(40 if lang == "rare" else 2400):
            good = is_good[len(rows)] = generator.random.random() < 0.7
            rate = (good_rate if good else bad_rate) + 0.22 * generator.random.random()
            words = [
                word + "#" * (generator.random.random() < rate)
                for word in generator.words(80)
            ]
            rows.append((len(rows), " ".join(words), lang))
    labels = [(doc_id, int(is_good[doc_id])) for doc_id in range(0, len(rows), 2)]
    labels += [(None, 1), (1, None), labels[0]]
    docs = frame(either, rows)

    cutoffs = calibrate(
        docs, either.createDataFrame(labels, "doc_id long, quality int")
    )
    unseen = collect_sorted(
        apply_rules(docs, cutoffs).select("doc_id", "lang", "kept")
    )[1::2]

    def compute_rejection_rate(lang: str | None, good: bool) -> float:
        kept_flags = [
            r["kept"]
            for r in unseen
            if r["lang"] == lang and is_good[r["doc_id"]] == good
        ]
        return 1 - sum(kept_flags) / len(kept_flags)

    for lang in ("en", None):
        assert compute_rejection_rate(lang, good=True) <= 0.05
        assert compute_rejection_rate(lang, good=False) >= 0.3
    assert (
        compute_rejection_rate("rare", good=True)
        == compute_rejection_rate("rare", good=False)
        == 0
    )


def test_cutoffs_match_brute_force_search_within_risk_bound(spark):
    generator = TextGenerator(seed=2)
    rows = []
    labels = []
    holdout = {"en": [], None: [], "rare": []}
    for lang, size in {"en": 900, None: 400, "rare": 30}.items():
        for _ in range(size):
            is_good = generator.random.random() < 0.7
            symbol_rate, capital_rate = (
                generator.random.random() * (0.2 if is_good else 0.3) for _ in range(2)
            )
            words = [
                word + "#" * (generator.random.random() < symbol_rate)
                for word in generator.words(40)
            ]
            text = " ".join(
                w.title() if generator.random.random() < capital_rate else w
                for w in words
            )
            num_chars = sum(map(len, words))
            ratios = {
                "symbols": text.count("#") / num_chars,
                "capitals": sum(map(str.isupper, text)) / num_chars,
                "long_words": 1 - len(words) / num_chars,
                "duplicate_lines": 0,
            }
            rounded = {
                rule: math.ceil(ratio * 1e4) / 1e4 for rule, ratio in ratios.items()
            }
            holdout[lang].append((is_good, rounded))
            labels.append((len(rows), int(is_good)))
            rows.append((len(rows), text, lang))

    expected = set()
    risk = Fraction(1, 20)
    level = Fraction(1, 10) / len(holdout)
    for lang, samples in holdout.items():
        n = sum(is_good for is_good, _ in samples)
        cdf = list(
            accumulate(
                math.comb(n, k) * risk**k * (1 - risk) ** (n - k) for k in range(n)
            )
        )
        for rule in ratios:
            candidates = []
            for cutoff in {doc_ratios[rule] for _, doc_ratios in samples}:
                rejected = Counter(
                    is_good
                    for is_good, doc_ratios in samples
                    if doc_ratios[rule] > cutoff
                )
                if cdf[min(len(ratios) * (rejected[True] + 1), n) - 1] <= level:
                    candidates.append(
                        (
                            rejected[False] - rejected[True],
                            cutoff,
                            n,
                            rejected[True],
                            rejected[False],
                        )
                    )
            if candidates and max(candidates)[0] > 0:
                expected.add((lang, rule, *max(candidates)[1:]))
    assert {row[0] for row in expected} == {"en", None}
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    assert (
        set(map(tuple, calibrate(frame(spark, rows), labels_df).collect())) == expected
    )


def test_ratio_equal_to_cutoff_passes(spark):
    words = [f"wor{n}" for n in range(10)]
    texts = [" ".join(["####", *words[1:]]), " ".join(["####", "#abc", *words[2:]])]
    cutoffs = spark.createDataFrame([("en", "symbols", 0.1)], CUTOFFS_SCHEMA)
    rows = collect_sorted(apply_rules(documents(spark, texts), cutoffs))
    assert [(r["kept"], r["failed_rules"]) for r in rows] == [
        (True, []),
        (False, ["symbols"]),
    ]
