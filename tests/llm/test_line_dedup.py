from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pytest
import regex
from pyspark.sql import functions as F

from tests.comparison import stages_run
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted,
    record_pair_row_counts,
    documents,
    min_id_components,
    record_python_plan_nodes,
)
from wedgework.llm import word_edits
from wedgework.llm.line_dedup import dedup_lines


def normalised(line: str) -> tuple[str, ...]:
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def edit_distance(left: tuple, right: tuple) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def is_near_duplicate(left: tuple, right: tuple, percent: int = 80) -> bool:
    max_edits = (100 - percent) * max(len(left), len(right)) // 100
    return (
        abs(len(left) - len(right)) <= max_edits
        and edit_distance(left, right) <= max_edits
    )


def removed_lines(spark, texts: list[str], **options) -> list[list[int]]:
    return [
        row["removed_lines"]
        for row in collect_sorted(dedup_lines(documents(spark, texts), **options))
    ]


@pytest.mark.parametrize("recall", [0.9999, 1])
def test_removed_lines_match_all_pairs_comparison(either, recall):
    """Several pairs are exactly at the similarity threshold, so finding all needs long fingerprints."""
    generator = TextGenerator()
    originals = [generator.text(count) for count in (2, 4, 12, 40, 60, 90, 120)]
    lines = [generator.edited(line, n % 4) for line in originals[1:] for n in range(24)]
    lines += [f"  {line.upper()}!" for line in originals] * 2 + ["", "---", "---"]
    lines += [" ".join(reversed(line.split())) for line in originals]
    lines += [generator.text(20) for _ in range(30)]
    generator.random.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)),
    ]

    line_words = {
        (doc_id, line_number): normalised(line)
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate((text or "").split("\n"))
        if normalised(line)
    }
    edges = [
        (a, b)
        for a, b in combinations(line_words, 2)
        if is_near_duplicate(line_words[a], line_words[b])
    ]
    representatives = min_id_components(line_words, edges)
    assert (
        sum(
            line_words[key] != line_words[first_key]
            for key, first_key in representatives.items()
        )
        > 20
    )

    rows = collect_sorted(dedup_lines(documents(either, texts), recall=recall))
    for row, text in zip(rows, texts, strict=True):
        doc_lines = dict(enumerate((text or "").split("\n")))
        removed = [
            n
            for n in doc_lines
            if representatives.get(key := (row["doc_id"], n), key) != key
        ]
        assert row["removed_lines"] == removed
        assert row["clean_text"] == (
            text and "\n".join(doc_lines[n] for n in doc_lines if n not in removed)
        )


def test_exact_search_finds_all_pairs_at_threshold_and_none_below(spark):
    """Evenly spaced edits are the worst case because they leave the fewest shared trigrams."""
    texts, expected = [], []
    for count, edit_type, extra_edit in product(
        (4, 5, 9, 10, 12, 25, 60, 100), range(3), range(2)
    ):
        words = [f"w{len(texts)}x{n}" for n in range(count)]
        step, n_deleted, inserted = [(5, 1, ["new"]), (5, 1, []), (4, 0, ["new"])][
            edit_type
        ]
        edited = words[:-1] + ["other"] if extra_edit else list(words)
        for position in reversed(range(2, count // step * step, step)):
            edited[position : position + n_deleted] = inserted
        assert extra_edit or is_near_duplicate(words, edited)
        texts += [" ".join(words), " ".join(edited)]
        expected += [[], [0] if is_near_duplicate(words, edited) else []]
    assert removed_lines(spark, texts, recall=1) == expected


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_fingerprints_approximate_target_recall_at_threshold(spark, recall):
    """Replace 20% of the words (the threshold), 10%, or one word more than the threshold allows."""
    generator = TextGenerator(vocabulary=100_000)
    texts = []
    cases = []
    for count, kind, _ in product(
        (5, 10, 20, 60, 200), ("limit", "near", "beyond"), range(120)
    ):
        words = generator.random.sample(generator.vocabulary, count)
        texts.append(" ".join(words))
        edits = {"limit": count // 5, "near": count // 10, "beyond": count // 5 + 1}[
            kind
        ]
        for position in generator.random.sample(range(count), edits):
            words[position] = "x" + generator.random.choice(generator.vocabulary)[1:]
        texts.append(" ".join(words))
        cases.append((kind, count))
    removed = removed_lines(spark, texts, recall=recall)
    match_counts = Counter(
        case for case, removed_lines in zip(cases, removed[1::2]) if removed_lines
    )
    assert not any(removed[::2])
    for kind, count in set(cases):
        min_rate, max_rate = {
            "limit": (recall - 0.1, 1),
            "near": (0.98, 1),
            "beyond": (0, 0),
        }[kind]
        assert min_rate <= match_counts[kind, count] / 120 <= max_rate, (kind, count)


def test_word_hash_collisions_do_not_cause_false_matches(spark):
    """The first two lines have identical sketches even though two of their five words differ."""
    words = spark.range(6000).select(F.concat(F.lit("w"), "id").alias("word"))
    by_hash = words.groupBy(F.pmod(F.hash("word"), F.lit(word_edits.LETTERS)))
    hash_buckets = by_hash.agg(F.sort_array(F.collect_list("word")).alias("twins"))
    (a, b), (c, d) = sorted(
        row.twins for row in hash_buckets.filter("size(twins) = 2").collect()
    )[:2]
    texts = [f"{a} {c} shipped to paris", f"{b} {d} shipped to paris"]
    lines = spark.createDataFrame(
        enumerate(map(str.split, texts)), "node int, words array<string>"
    )
    left, right = word_edits.build_line_features(lines).collect()
    assert left.sketch == right.sketch
    is_match = word_edits.matches(0.8, F.lit(left.content), F.lit(right.content))
    assert spark.range(1).select(is_match).first()[0] is False

    texts += ["order w1008 shipped to paris", "order w513 shipped to rome"]
    assert (
        removed_lines(spark, texts) == removed_lines(spark, texts, recall=1) == [[]] * 4
    )


def test_pair_row_count_scales_linearly_for_loosely_similar_lines(spark, monkeypatch):
    """Each line has two of ten words replaced, so it matches only one in 45 of the others.

    All matches are exactly at the threshold. The default recall would miss about one line in 4,000.
    """
    pair_row_counts = record_pair_row_counts(monkeypatch)
    rng = random.Random(0)
    rows_per_run = []
    template = "kindly unsubscribe whenever weekly offers become tiresome through account settings"
    for size in (3000, 6000):
        replaced = [frozenset(rng.sample(range(10), 2)) for _ in range(size)]
        texts = [
            " ".join(
                f"x{line}x{n}" if n in positions else w
                for n, w in enumerate(template.split())
            )
            for line, positions in enumerate(replaced)
        ]
        removed = removed_lines(spark, texts, recall=0.99)
        retained_ids = [
            line for line, removed_lines in enumerate(removed) if not removed_lines
        ]
        assert retained_ids == sorted(map(replaced.index, set(replaced)))
        rows_per_run.append(sum(pair_row_counts) - sum(rows_per_run))
    assert rows_per_run[1] < 2.5 * rows_per_run[0]


@pytest.mark.parametrize("percent", [40, 60, 80, 100])
def test_exact_search_respects_similarity_threshold(spark, percent):
    generator = TextGenerator(vocabulary=200)
    originals = [generator.text(count) for count in range(6, 26)]
    texts = [
        generator.edited(text, edits)
        for text in originals
        for edits in (5, 0, 3, 0, 1, 4)
    ]
    lines = dict(enumerate(map(normalised, texts)))
    edges = [
        (a, b)
        for a, b in combinations(lines, 2)
        if is_near_duplicate(lines[a], lines[b], percent)
    ]
    rows = collect_sorted(
        dedup_lines(documents(spark, texts), similarity=percent / 100, recall=1)
    )
    retained_ids = {row["doc_id"] for row in rows if not row["removed_lines"]}
    assert retained_ids == set(min_id_components(lines, edges).values())


def test_very_long_lines_are_compared_without_truncation(spark):
    generator = TextGenerator(vocabulary=40)
    long_line = generator.text(100_000)
    words = TextGenerator(seed=5).words(3000)
    shifted = words[:1] * 2 + words
    half_reversed = words[:1500] + words[:1499:-1]
    texts = [
        long_line,
        generator.edited(long_line, 3),
        *map(" ".join, (words, shifted, half_reversed)),
    ]
    texts.append("again\n" * 20_000)
    assert removed_lines(spark, texts) == [[], [0], [], [0], [], list(range(1, 20_000))]


def test_unrelated_lines_do_not_shuffle_one_row_per_key(spark):
    generator = TextGenerator(vocabulary=100_000)
    texts = [
        " ".join(generator.random.sample(generator.vocabulary, 30)) for _ in range(2000)
    ]
    with stages_run(spark) as stages:
        assert removed_lines(spark, texts) == [[]] * len(texts)
    assert sum(stage.rows_shuffled for stage in stages) < 8 * len(texts)


@pytest.mark.parametrize("recall", [0.9, 1])
def test_runs_without_python_workers(spark, tmp_path, monkeypatch, recall):
    generator = TextGenerator()
    python_nodes = record_python_plan_nodes(monkeypatch)
    line = generator.text(60)
    output_dir = str(tmp_path / "result")
    docs = documents(spark, [line, generator.edited(line, 1), line, generator.text(60)])
    dedup_lines(docs, recall=recall).write.parquet(output_dir)
    assert len(python_nodes) > 1 and not any(python_nodes)
    assert [
        row["removed_lines"] for row in collect_sorted(spark.read.parquet(output_dir))
    ] == [[], [0], [0], []]
