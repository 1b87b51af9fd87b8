from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_words,
    collect_sorted,
    documents,
    frame,
)
from wedgework.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNeyModel
from wedgework.llm.perplexity import filter_by_perplexity
from wedgework.llm.rows import Corpus

START, END, RARE = " start", " end", " rare"


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts: list[str], min_count: int):
        word_counts = Counter(word for text in texts for word in ascii_words(text))
        self.known = {word for word, count in word_counts.items() if count >= min_count}
        self.rare_words = max(1, len(word_counts) - len(self.known))
        self.followers = defaultdict(dict)
        self.discounts = {}
        ngram_counts = Counter(
            trigram for text in texts for trigram in self.trigrams(text)
        )
        for order in (3, 2, 1):
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n, estimates = Counter(ngram_counts.values()), [0]
            if n[1] and n[2] and n[3] and n[4]:
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            self.discounts[order] = [
                0,
                *(estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS),
            ]
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def trigrams(self, text: str | None) -> list[tuple]:
        words = [
            START,
            START,
            *(w if w in self.known else RARE for w in ascii_words(text)),
            END,
        ]
        return list(zip(words, words[1:], words[2:]))

    def chance(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.known) + 2)
        )
        counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not counts:
            return lower_order_prob
        count = counts.get(ngram[-1], 0)
        discount_mass = sum(
            discounts[min(word_count, 3)] for word_count in counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(counts.values())

    def log_probability(self, text: str | None) -> float:
        return sum(
            math.log(self.chance(ngram) / (self.rare_words if ngram[-1] == RARE else 1))
            for ngram in self.trigrams(text)
        )


@pytest.mark.parametrize(
    ("session", "training_texts", "head"),
    [
        ("spark", 60, 1000),
        ("spark", 60, 40),
        ("spark", 60, 0),
        ("spark", 0, 1000),
        ("cluster", 25, 1000),
        ("cluster", 25, 10),
    ],
)
def test_scores_match_reference_implementation(request, session, training_texts, head):
    """The model includes every word seen at least twice, regardless of how many are broadcast."""
    spark = request.getfixturevalue(session)
    generator = TextGenerator(vocabulary=150)
    training = [generator.text(n) for n in range(training_texts)] + [
        "hot " * training_texts
    ] * 3
    training = training if training_texts else []
    texts = [
        *EDGE_CASE_TEXTS,
        *training[:9],
        *(generator.text(30) for _ in range(40)),
        *["hot " * 50] * 60,
    ]
    reference = ReferenceKneserNey(training, min_count=2)
    for context in [(START, START), ("hot", "hot"), (END, END)]:
        vocabulary = [*reference.known, RARE, END]
        assert sum(
            reference.chance((*context, word)) for word in vocabulary
        ) == pytest.approx(1)

    model = KneserNeyModel.train(documents(spark, training), head)
    rows = collect_sorted(model.score(Corpus.of(documents(spark, texts)).texts), "id")
    for row, text in zip(rows, texts, strict=True):
        assert row["n_words"] == len(ascii_words(text))
        assert row["log_probability"] == pytest.approx(
            reference.log_probability(text), abs=1e-6
        )


def test_per_language_cutoffs_keep_clean_text_and_drop_noise(spark):
    """Clean text in the second language has higher perplexity than noise in the first."""
    generators = {
        "en": TextGenerator(1, vocabulary=10),
        None: TextGenerator(2, vocabulary=400),
    }
    rows, is_noise = [], []
    for lang, generator in generators.items():
        for i in range(500):
            # Synthetic noise: 20% of the words appear in no other text.
            is_noise.append(i % 10 == 1)
            noise = [f"{lang}{i}x{n}" for n in range(20 * is_noise[-1])]
            rows.append(
                (len(rows), " ".join(generator.words(100 - len(noise)) + noise), lang)
            )
    extra = [
        (1001, "no trusted texts", "xx"),
        (1003, generators["en"].text(100_000), "en"),
    ]
    trusted = spark.createDataFrame(
        [(n,) for n in [*range(0, 1000, 2), 0, None]], "doc_id long"
    )
    *scored, unseen_lang_doc, long_doc = collect_sorted(
        filter_by_perplexity(frame(spark, rows + extra), trusted)
    )

    assert not any(row["kept"] for row, noisy in zip(scored, is_noise) if noisy)
    for lang in generators:
        lang_rows = [row for row in scored if row["lang"] == lang]
        holdout_kept = [
            row["kept"] for row in lang_rows[1::2] if not is_noise[row["doc_id"]]
        ]
        assert sum(holdout_kept) >= 0.96 * len(holdout_kept)
        tiers = [
            row["tier"] for row in sorted(lang_rows, key=lambda row: row["perplexity"])
        ]
        assert tiers == sorted(tiers) and all(
            160 <= n <= 174 for n in Counter(tiers).values()
        )
    assert scored[1]["perplexity"] < scored[-1]["cutoff"]
    assert (
        unseen_lang_doc["cutoff"] > unseen_lang_doc["perplexity"]
        and unseen_lang_doc["kept"]
        and long_doc["kept"]
    )


def quantile(values, fraction: float) -> int:
    ordered = sorted(values)
    return ordered[math.ceil(round(fraction * len(ordered), 9)) - 1]


@pytest.mark.parametrize(
    "trusted_of", [{"en": 150, "few": 5, None: 0}, {"en": 0, "few": 0}]
)
def test_per_language_cutoffs_match_reference_calculation(spark, trusted_of):
    rows, trusted = [], []
    for seed, (lang, count) in enumerate(trusted_of.items()):
        generator = TextGenerator(seed, vocabulary=12)
        trusted += range(len(rows), len(rows) + count)
        texts = [generator.text(300) for _ in range(count + 60)]
        # Synthetic noise: half of the words appear in no other text of this language.
        texts += [
            " ".join(generator.words(9) + [f"noise{n}x{k}" for k in range(9)])
            for n in range(3)
        ]
        rows += [(len(rows) + i, text, lang) for i, text in enumerate(texts)]
    trusted_ids = frame(spark, [(doc_id,) for doc_id in trusted])
    scored = collect_sorted(
        filter_by_perplexity(frame(spark, rows), trusted_ids, quantile=0.97)
    )

    log_bins = [math.ceil(1000 * math.log(row["perplexity"])) for row in scored]
    ids_by_lang = {
        lang: [n for n, row in enumerate(rows) if row[2] == lang] for lang in trusted_of
    }
    samples = {
        lang: [log_bins[n] for n in ids_by_lang[lang][: trusted_of[lang] or None]]
        for lang in ids_by_lang
    }
    medians = {lang: quantile(values, 0.5) for lang, values in samples.items()}
    spreads, deviations = {}, {}
    for lang, ids in ids_by_lang.items():
        low, high = (
            quantile((log_bins[n] for n in ids), fraction)
            for fraction in (1 / 3, 2 / 3)
        )
        spreads[lang] = max(high - low, 1)
        deviations |= {
            n: math.ceil(100 * (log_bins[n] - medians[lang]) / spreads[lang])
            for n in ids
        }
    margin = quantile((deviations[n] for n in trusted or deviations), 0.97)
    for lang, count in trusted_of.items():
        pooled_cutoff = medians[lang] + math.ceil(spreads[lang] * margin / 100)
        cutoff_bin = quantile(samples[lang], 0.97) if count >= 20 else pooled_cutoff
        for doc_id in ids_by_lang[lang]:
            assert scored[doc_id]["cutoff"] == pytest.approx(
                math.exp(cutoff_bin / 1000)
            )
            assert scored[doc_id]["kept"] == (log_bins[doc_id] <= cutoff_bin)
        kept_flags = [scored[doc_id]["kept"] for doc_id in ids_by_lang[lang]]
        assert not count or (
            sum(kept_flags[:-3]) > 0.8 * len(kept_flags) and not any(kept_flags[-3:])
        )
