from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.conftest import create_isolated_session
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_words,
    collect_sorted,
    record_pair_row_counts,
    documents,
    min_id_components,
)
from wedgework import settings
from wedgework.llm.dart_minhash import compute_signatures
from wedgework.llm.near_dedup import near_duplicates


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 1), (3, 0.01), (50, 1), (50, 900), (9000, 2)]
)
def test_signatures_estimate_weighted_jaccard_similarity(elements, scale):
    rng = np.random.default_rng(elements)
    num_hashes = 4096
    ids = rng.integers(1 << 64, size=elements, dtype=np.uint64)
    weights = rng.exponential(scale, (2, elements))
    left, right = compute_signatures(
        np.arange(2).repeat(elements), np.tile(ids, 2), weights.ravel(), num_hashes
    )
    jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(left == right) == pytest.approx(jaccard, abs=2 / num_hashes**0.5)
    [unbatched] = compute_signatures(
        np.zeros(elements, int), ids[::-1], weights[1, ::-1], num_hashes
    )
    assert unbatched.tolist() == right.tolist()


def shingles(text: str | None) -> Counter:
    words = ascii_words(text)
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def test_duplicate_classes_match_all_pairs_comparison(either):
    generator = TextGenerator()
    original = generator.text(150)
    passage = generator.text(80)
    repeated_phrase = generator.text(10) + " "
    texts = [*EDGE_CASE_TEXTS, "one", "one two", *[original] * 20]
    texts += [generator.edited(original, n % 7) for n in range(60)]
    texts += [f"{passage} {generator.text(n)}" for n in range(0, 60, 2)]
    texts += [repeated_phrase * count for count in (2, 10, 12, 30)]
    texts.append(generator.text(200))
    for _ in range(12):
        texts.append(generator.edited(texts[-1], 3))
    distinct_words = [f"w{n}" for n in range(54)]
    texts += [" ".join(distinct_words[:count]) for count in (35, 44, 54)]
    generator.random.shuffle(texts)

    multisets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 5 * (multisets[a] & multisets[b]).total()
        >= 4 * (multisets[a] | multisets[b]).total()
    ]
    expected = min_id_components(range(len(texts)), edges)
    rows = collect_sorted(near_duplicates(documents(either, texts)))
    assert {row["doc_id"]: row["class_id"] for row in rows} == expected
    assert all(row["kept"] == (row["doc_id"] == row["class_id"]) for row in rows)


def test_pair_row_count_scales_linearly_for_loosely_similar_texts(spark, monkeypatch):
    """Each text has a unique word at two of ten positions, so it matches one in 45 of the others."""
    pair_row_counts = record_pair_row_counts(monkeypatch)
    rows_per_run = []
    positions = list(combinations(range(5, 100, 10), 2))
    for size in (1000, 2000):
        texts = [
            " ".join(
                f"own{doc_id}" if n in positions[doc_id % 45] else f"w{n}"
                for n in range(104)
            )
            for doc_id in range(size)
        ]
        rows = collect_sorted(near_duplicates(documents(spark, texts)))
        assert [row["class_id"] for row in rows] == [
            doc_id % 45 for doc_id in range(size)
        ]
        rows_per_run.append(sum(pair_row_counts) - sum(rows_per_run))
    assert rows_per_run[1] < 2.5 * rows_per_run[0]


def test_very_long_texts_are_compared_without_truncation(spark):
    """The candidate pairs fit within the broadcast threshold, but the shingles do not."""
    spark, generator = (
        create_isolated_session(spark, {settings.BROADCAST_BYTES: 100_000}),
        TextGenerator(),
    )
    prefix = generator.text(60_000)
    original = f"{prefix} {generator.text(20_000)}"
    texts = [
        original,
        generator.edited(original, 500),
        f"{prefix} {generator.text(20_000)}",
    ]
    assert [
        row["class_id"]
        for row in collect_sorted(near_duplicates(documents(spark, texts)))
    ] == [0, 0, 2]
