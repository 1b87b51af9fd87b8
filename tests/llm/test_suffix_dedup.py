from __future__ import annotations

from collections import defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_words,
    collect_sorted,
    documents,
)
from wedgework.llm.suffix_dedup import dedup_passages


def assert_matches_all_windows(
    spark, texts: list[str | None], window_size: int
) -> None:
    ngram_index = defaultdict(list)
    for doc_id, words in enumerate(map(ascii_words, texts)):
        for start in range(len(words) - window_size + 1):
            ngram_index[" ".join(words[start : start + window_size])].append(
                (doc_id, start)
            )
    expected = {"repeated": defaultdict(set), "removed": defaultdict(set)}
    for matches in (matches for matches in ngram_index.values() if len(matches) > 1):
        for kind, occurrences in (("repeated", matches), ("removed", matches[1:])):
            for doc_id, start in occurrences:
                expected[kind][doc_id].update(range(start, start + window_size))

    rows = collect_sorted(
        dedup_passages(documents(spark, texts), min_words=window_size)
    )
    for row, text in zip(rows, texts, strict=True):
        for kind, expected_positions in expected.items():
            actual_positions = [
                n for span in row[f"{kind}_spans"] for n in range(*span.values())
            ]
            assert actual_positions == sorted(expected_positions[row["doc_id"]])
            assert row[f"n_{kind}_words"] == len(actual_positions)
        removed_positions = expected["removed"][row["doc_id"]]
        remaining_words = [
            word
            for n, word in enumerate(ascii_words(text))
            if n not in removed_positions
        ]
        assert ascii_words(row["clean_text"]) == remaining_words
        assert removed_positions or row["clean_text"] == text


def test_finds_exact_word_spans_of_duplicate_passages(either):
    generator = TextGenerator()
    passage = generator.words(200)
    texts = [
        *EDGE_CASE_TEXTS,
        "echo " * 120,
        (generator.text(30) + "\n") * 4,
        *[generator.text(70)] * 3,
    ]
    for _ in range(40):
        start = generator.random.randrange(140)
        length = generator.random.randint(45, 60)
        excerpt = "  ".join(passage[start : start + length])
        texts.append(
            f"{generator.text(start % 9)} {excerpt}\n{generator.text(length % 4 * 20)}"
        )
    assert_matches_all_windows(either, texts, 50)


@pytest.mark.parametrize("size", [1, 2, 7, 12])
def test_finds_duplicates_between_non_adjacent_suffixes(either, size):
    """With a two-word vocabulary, the longest match to the right is rarely the longest overall."""
    generator = TextGenerator(vocabulary=2)
    assert_matches_all_windows(either, [generator.text(n) for n in range(40)], size)


def test_finds_duplicate_passage_at_end_of_long_text(spark):
    generator = TextGenerator()
    passage = generator.text(50)
    assert_matches_all_windows(
        spark, [passage, f"{generator.text(100_000)} {passage}"], 50
    )
