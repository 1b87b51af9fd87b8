from __future__ import annotations

import re

import pytest

from tests.conftest import create_isolated_session
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, collect_sorted, documents
from wedgework import settings
from wedgework.llm import decontamination
from wedgework.llm.decontamination import find_contamination

ITEMS_SCHEMA = "item_id long, text string"


def words(text: str | None) -> tuple[str, ...]:
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def hits(text: str | None, items: list[tuple]) -> tuple[set[int], list[str]]:
    doc_words = words(text)
    covered = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, words(item)) for item_id, item in items if words(item)
    ):
        size = min(13, len(item))
        ngrams = {item[i : i + size] for i in range(len(item) - size + 1)}
        for i in (
            i for i in range(len(doc_words)) if doc_words[i : i + size] in ngrams
        ):
            covered.update(range(i, i + size))
            matched_ids.add(item_id)
    return covered, sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("broadcast_bytes", [32 << 20, 4000, 60])
def test_hits_match_brute_force_search(spark, broadcast_bytes):
    session = create_isolated_session(
        spark, {settings.BROADCAST_BYTES: broadcast_bytes}
    )
    generator = TextGenerator()
    long = generator.text(30)
    other = generator.text(20)
    items = [
        (10, long),
        (9, long),
        (9, other),
        (3, "Tiny, É item"),
        (4, "solo"),
        (None, "no id"),
    ]
    items += [(5, None), (6, "?!"), (7, "la " * 14)]
    texts = [
        *EDGE_CASE_TEXTS,
        long,
        f"{generator.text(50)}\n{long.replace(' ', ', ')}; {other} {generator.text(5)}",
        *(" ".join(long.split()[4 : 4 + count]) for count in (12, 13)),
        "... TINY-É_Item; tiny é item",
        *("solo " + "x " * count for count in (19, 20)),
        "with no id",
        "la " * 40,
        f"{generator.text(60_000)} {other}",
    ]
    result = find_contamination(
        documents(session, texts), session.createDataFrame(items, ITEMS_SCHEMA)
    )
    for row, text in zip(collect_sorted(result), texts, strict=True):
        covered, item_ids = hits(text, items)
        doc_words = words(text)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(doc_words),
            len(covered),
            item_ids,
        )
        assert row["contaminated"] == (0 < len(doc_words) <= 20 * len(covered))
        assert [
            n for span in row["hit_spans"] for n in range(*span.values())
        ] == sorted(covered)
        assert words(row["clean_text"]) == tuple(
            w for n, w in enumerate(doc_words) if n not in covered
        )
        assert covered or row["clean_text"] == text


def test_large_benchmark_scans_corpus_once(spark, monkeypatch):
    """Scale down both the default broadcast threshold and an 8M n-gram benchmark by 100x."""
    session = create_isolated_session(
        spark, {settings.BROADCAST_BYTES: (32 << 20) // 100}
    )
    items = [
        (item, " ".join(f"w{item}x{n}" for n in range(112))) for item in range(800)
    ]
    texts = [
        TextGenerator().text(50_000),
        *(" ".join(text.split()[5:25]) for _, text in items[::80]),
    ]
    candidate_counts = []
    find_candidates = decontamination._suspects

    def record_candidate_count(*args):
        candidate_counts.append(find_candidates(*args).count())
        return find_candidates(*args)

    monkeypatch.setattr(decontamination, "_suspects", record_candidate_count)
    result = find_contamination(
        documents(session, texts), session.createDataFrame(items, ITEMS_SCHEMA)
    )
    actual = [(row["n_hit"], row["item_ids"]) for row in collect_sorted(result)]
    assert actual == [(0, []), *((20, [str(item)]) for item, _ in items[::80])]
    # The prefilter passes the 80 true matches plus a few false positives, which word comparison rejects.
    assert len(candidate_counts) == 1 and 80 < candidate_counts[0] < 200


def test_empty_benchmark_produces_no_hits(spark):
    result = find_contamination(
        documents(spark, ["some text"]), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert result.select("n_hit", "item_ids", "contaminated").collect() == [
        (0, [], False)
    ]


def test_distinguishes_short_items_with_shared_prefix(spark):
    generator = TextGenerator(vocabulary=4)
    prefix = generator.words(15)
    items = [(size, " ".join(prefix[:size])) for size in range(3, 16)]
    items += [(100 + i, generator.text(4 + i % 5)) for i in range(20)]
    texts = [" ".join(["x", *prefix[:size]]) for size in range(16)]
    texts += [generator.text(200) for _ in range(10)]
    result = find_contamination(
        documents(spark, texts), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    for row, text in zip(collect_sorted(result), texts, strict=True):
        covered, item_ids = hits(text, items)
        assert [
            n for span in row["hit_spans"] for n in range(*span.values())
        ] == sorted(covered)
        assert row["item_ids"] == item_ids
