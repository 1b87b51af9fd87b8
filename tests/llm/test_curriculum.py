from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    ascii_words,
    collect_sorted,
    frame,
    allocate_capped_budget,
)
from wedgework.llm.curriculum import Curriculum

DOCS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
SCHEDULES_SCHEMA = pa.schema({"source": pa.string(), "weights": pa.list_(pa.float64())})

KNOTS = (0.0, 0.25, 0.5, 1.0)
WEIGHTS = {
    "web": [6, 5, 4, 1],
    "late": [0, 0, 0, 6],
    "paused": [2, 0, 0, 2],
    "scarce": [9, 9, 9, 9],
    None: [1, 1, 1, 1],
}


def make_corpus_rows() -> list[tuple]:
    rng = random.Random(0)
    counts = {
        "web": 400,
        "late": 80,
        "paused": 150,
        "scarce": 12,
        None: 120,
        "unlisted": 20,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [(n, "w " * rng.randrange(40), source) for n, source in enumerate(sources)]


def plan(spark, rows, weights, **options) -> Curriculum:
    schedules = frame(spark, weights.items(), SCHEDULES_SCHEMA)
    return Curriculum.plan(frame(spark, rows, DOCS_SCHEMA), schedules, **options)


def test_stream_follows_schedules_and_meets_targets(either, tmp_path):
    rows = make_corpus_rows()
    curriculum = plan(either, rows, WEIGHTS, knots=KNOTS, budget=1.4, max_epochs=2)
    curriculum.stream().write.parquet(str(tmp_path / "stream"))
    files = sorted((tmp_path / "stream").glob("*.parquet"))
    stream = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert [row["start"] for row in stream] == [
        0,
        *accumulate(r["size"] for r in stream),
    ][:-1]
    assert [row["position"] for row in stream] == sorted(
        row["position"] for row in stream
    )
    assert all(row["text"] == rows[row["doc_id"]][1] for row in stream)

    grid = np.linspace(0, 1, 40_001)
    sizes = Counter()
    cumulative_weights = {}
    for _, text, source in rows:
        sizes[source] += len(text.split())
    for source, weights in WEIGHTS.items():
        midpoint_weights = np.interp((grid[1:] + grid[:-1]) / 2, KNOTS, weights)
        cumulative_weights[source] = np.append(0, np.cumsum(midpoint_weights)) / len(
            midpoint_weights
        )
    means = {
        source: cumulative[-1] for source, cumulative in cumulative_weights.items()
    }
    targets = allocate_capped_budget(
        1.4 * sizes.total(), means, {s: 2 * size for s, size in sizes.items()}
    )
    assert [name for name in targets if targets[name] == 2 * sizes[name]] == [
        "late",
        "scarce",
    ]

    for source, target in targets.items():
        source_rows = [row for row in stream if row["source"] == source]
        sampled_sizes = np.array([row["size"] for row in source_rows])
        assert abs(sampled_sizes.sum() - target) <= 2
        progress = (
            np.interp(
                [row["position"] for row in source_rows],
                grid,
                cumulative_weights[source],
            )
            / means[source]
        )
        np.testing.assert_allclose(
            progress * target, np.cumsum(sampled_sizes) - sampled_sizes / 2, atol=0.01
        )
        assert [row["epoch"] for row in source_rows] == sorted(
            row["epoch"] for row in source_rows
        )
        assert len({(row["doc_id"], row["epoch"]) for row in source_rows}) == len(
            source_rows
        )

    for row, (doc_id, text, source) in zip(
        collect_sorted(curriculum.documents()), rows, strict=True
    ):
        starts = [sample["start"] for sample in stream if sample["doc_id"] == doc_id]
        assert (row["size"], row["source_size"]) == (len(text.split()), sizes[source])
        assert row["target"] == pytest.approx(targets.get(source, 0))
        assert (row["starts"], row["taken"]) == (starts, len(starts) * row["size"])
        assert len(starts) <= 2


def test_order_depends_only_on_seed_and_differs_per_epoch(spark):
    def collect_doc_ids(rows: list[tuple], seed: int) -> list[int]:
        curriculum = plan(spark, rows, {"a": [1, 1]}, budget=5, max_epochs=2, seed=seed)
        return [row.doc_id for row in curriculum.stream().collect()]

    rows = [(n, "one two", "a") for n in range(30)]
    baseline = collect_doc_ids(rows, 0)
    assert (
        sorted(baseline[:30]) == sorted(baseline[30:])
        and baseline[:30] != baseline[30:]
    )
    assert baseline == collect_doc_ids(rows[::-1], 0) != collect_doc_ids(rows, 1)


def test_handles_edge_case_rows_long_text_and_conflicting_columns(spark):
    rows = [
        (n, text, "a") for n, text in enumerate([*EDGE_CASE_TEXTS, "word " * 300_000])
    ]
    rows += [(3, "same id", "a"), (None, "no id", None)]
    conflicting_cols = [
        F.lit("mine").alias(name)
        for name in (*CONFLICTING_COLUMNS, "epoch", "weights", "SIZE")
    ]
    docs = frame(spark, [*rows, (3, "same id", "b"), rows[4]], DOCS_SCHEMA).select(
        "*", *conflicting_cols
    )
    schedules = frame(
        spark, [("a", [1, 1]), ("a", [1, 1]), (None, [0, 1])], SCHEDULES_SCHEMA
    )
    result = Curriculum.plan(docs, schedules).documents().toArrow().to_pylist()
    assert Counter((r["doc_id"], r["text"], r["source"]) for r in result) == Counter(
        rows
    )
    for row in result:
        assert row["taken"] == row["size"] == len(ascii_words(row["text"]))
        assert {row[name] for name in (*CONFLICTING_COLUMNS, "epoch", "weights")} == {
            "mine"
        }


def test_accepts_custom_size_column(spark):
    docs = frame(spark, [(n, None, "a") for n in (None, -5, 7)], DOCS_SCHEMA)
    curriculum = Curriculum.plan(
        docs, frame(spark, [("a", [1, 1])], SCHEDULES_SCHEMA), size=F.col("doc_id")
    )
    assert curriculum.sources().collect() == [("a", 7, 1.0, 7.0)]


def test_empty_input_returns_empty_curriculum(spark):
    curriculum = plan(spark, [], WEIGHTS, knots=KNOTS)
    assert curriculum.documents().collect() == curriculum.stream().collect() == []


@pytest.mark.parametrize(
    "weights", [[[1]], [[1, -1]], [[1, None]], [None], [[1, 1], [1, 2]]]
)
def test_rejects_invalid_schedule(spark, weights):
    schedules = frame(
        spark, [("a", schedule) for schedule in weights], SCHEDULES_SCHEMA
    )
    with pytest.raises(ValueError, match="one schedule"):
        Curriculum.plan(frame(spark, [(0, "text", "a")], DOCS_SCHEMA), schedules)
