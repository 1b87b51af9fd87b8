from __future__ import annotations

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMNS, frame
from wedgework.llm import vector_blocks
from wedgework.llm.hard_negatives import mine_hard_negatives
from wedgework.llm.hilbert import hilbert_indices
from wedgework.llm.vector_blocks import VectorBlocks, score_ranges

VECTOR_TYPE = pa.list_(pa.float64())
SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": VECTOR_TYPE, "label": pa.string()}
)


def brute_force_triples(
    rows, is_anchor, counts=(5, 5), percent=(80, 100), scale=256
) -> Counter:
    valid_rows = {
        (vec_id, tuple(math.floor(scale * x) for x in vector), label)
        for vec_id, vector, label in rows
        if None not in (vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triples = Counter()
    for anchor in (row for row in valid_rows if is_anchor(row[0])):
        scored = [
            (sum(x * y for x, y in zip(anchor[1], vector)), vec_id, label == anchor[2])
            for vec_id, vector, label in valid_rows - {anchor}
        ]
        scored.sort(key=lambda row: (-row[0], math.inf if row[1] is None else row[1]))
        for positive_score, positive, _ in [row for row in scored if row[2]][
            : counts[0]
        ]:
            candidates = [
                (score, vec_id)
                for score, vec_id, same_label in scored
                if not same_label
                and percent[0] * positive_score
                <= 100 * score
                <= percent[1] * positive_score
            ]
            for rank, (score, negative) in enumerate(candidates[: counts[1]], start=1):
                triples[anchor[0], positive, rank, negative, positive_score, score] += 1
    return triples


def collect_mined_triples(embeddings, is_anchor, **options) -> Counter:
    return Counter(
        map(tuple, mine_hard_negatives(embeddings, is_anchor, **options).collect())
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    padding = -dimensions * bits % 8
    indices = [
        int.from_bytes(row.tobytes(), "big") >> padding
        for row in hilbert_indices(cells, bits)
    ]
    assert sorted(indices) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1)) == {1}


def test_score_ranges_match_extremes_at_bounding_box_corners():
    rng = np.random.default_rng(0)
    anchors = rng.integers(-9, 10, (20, 4))
    box = np.sort(rng.integers(-9, 10, (2, 4)), axis=0)
    scores = np.array(list(product(*box.T))) @ anchors.T
    min_scores, max_scores = score_ranges(anchors, box[:1], box[1:])
    assert (min_scores == scores.min(axis=0)).all() and (
        max_scores == scores.max(axis=0)
    ).all()


def test_triples_match_brute_force_with_ties_and_edge_cases(either, monkeypatch):
    monkeypatch.setattr(vector_blocks, "_PAGE_WINDOWS", 40)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (420, 5)) / 3
    vectors[::3] = vectors[0]
    rows = [(n - 60, list(v), "abc"[rng.integers(3)]) for n, v in enumerate(vectors)]
    rows += [
        (1000, None, "a"),
        (1004, [1.0] * 5, None),
        *(
            (1008 + 4 * n, [1.0, x], "a")
            for n, x in enumerate([None, math.nan, -math.inf])
        ),
        (1020, [], "a"),
        (1024, [2.0, -1.0], "b"),
        (1028, [1.0] * 5, "alone"),
        (1032, [1.0] * 5, "opposed"),
        (1033, [-1.0] * 5, "opposed"),
        (None, list(vectors[0] * 1.1), "a"),
        (8, [0.9] * 5, "c"),
        *rows[:9],
    ]
    conflicting = [
        F.lit("mine").alias(name)
        for name in (*CONFLICTING_COLUMNS, "vector", "is_anchor", "rank")
    ]
    embeddings = frame(either, rows, SCHEMA).select("*", *conflicting)
    expected = brute_force_triples(
        rows, lambda vec_id: vec_id is not None and vec_id % 4 == 0
    )
    assert len(expected) > 2000 and any(None in triple for triple in expected)
    assert (
        collect_mined_triples(embeddings, F.col("vec_id") % 4 == 0, block_rows=16)
        == expected
    )


@pytest.mark.parametrize("scale", [1 << 20, 1 << 30])
def test_scores_are_exact_at_large_quantization_scale(spark, scale):
    vectors = np.random.default_rng(2).uniform(-1, 1, (60, 3))
    rows = [(n, list(vector), "ab"[n % 2]) for n, vector in enumerate(vectors)]
    options = {"percent": (50, 95), "scale": scale}
    actual = collect_mined_triples(
        frame(spark, rows, SCHEMA), F.lit(True), positives=2, negatives=3, **options
    )
    assert actual == brute_force_triples(rows, lambda _: True, (2, 3), **options)


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], "a"), (2, [1.0], "a"), (3, [1.0], "b")]]
)
def test_returns_no_rows_without_anchors(spark, rows):
    assert not collect_mined_triples(frame(spark, rows, SCHEMA), F.col("vec_id") == 0)


@pytest.mark.parametrize("vector", [[1e30], [8e6] * 3])
def test_raises_on_int64_score_overflow(spark, vector):
    with pytest.raises(ValueError, match="scale"):
        collect_mined_triples(frame(spark, [(0, vector, "a")], SCHEMA), F.lit(True))


def test_clustering_prunes_blocks_and_duplicate_vectors_span_shards(spark, tmp_path):
    rng = np.random.default_rng(3)
    centroids = rng.choice([-100, 100], (40, 16))
    vectors = centroids[rng.integers(40, size=6000)] + rng.integers(-9, 10, (6000, 16))
    vectors[::3] = centroids[0]
    ids = np.arange(6000)
    columns = {"id": ids, "label": ids % 2, "is_anchor": ids % 50 == 0}
    table = pa.table(
        columns | {"vector": pa.array(vectors.tolist(), pa.list_(pa.int32()))}
    )
    output_dir = str(tmp_path / "with space")
    blocks = VectorBlocks.write(
        spark.createDataFrame(table), output_dir, block_rows=30, shard_rows=600
    )
    assert blocks.rows.groupBy("shard").count().agg(F.max("count")).first()[0] < 1000

    unbounded = "id AS window", "-1000000L AS low", "1000000L AS high"
    windows = blocks.rows.filter("is_anchor").selectExpr("*", *unbounded)
    result = blocks.search(windows, 3, same_label=False)
    expected = {
        (anchor, rank, negative)
        for anchor in ids[::50]
        for rank, negative in enumerate(
            ids[1::2][np.argsort(-vectors[1::2] @ vectors[anchor], kind="stable")[:3]],
            start=1,
        )
    }
    assert {row[:3] for row in result.frame.collect()} == expected
    assert result.metrics["blocks_read"] < 0.15 * len(ids[::50]) * len(ids) / 30
