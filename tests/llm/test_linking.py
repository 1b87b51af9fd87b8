from __future__ import annotations

import random
from itertools import combinations, pairwise

from pyspark.sql import functions as F

from tests.llm.corpora import min_id_components
from wedgework.llm import linking
from wedgework.llm.linking import Similarity, connected_groups, find_representatives
from wedgework.sources.scratch import save

ITEMS_SCHEMA = "node long, first long, value long, buckets array<long>"

# Two items match if their values differ by at most 3.
NUMERIC_SIMILARITY = Similarity(
    lambda items: items.frame.selectExpr("node", "value AS sketch", "value AS content"),
    lambda left, right: F.abs(left - right) <= 6,
    lambda left, right: F.abs(left - right) <= 3,
)


def test_components_match_all_pairs_comparison_within_buckets(either):
    rng = random.Random(0)
    rows = [
        (n, -n, rng.randrange(300), [0, *rng.sample(range(1, 40), 2)])
        for n in range(60)
    ]
    rows += [
        (n, -n, rng.randrange(300), rng.sample(range(1, 40), 3)) for n in range(60, 150)
    ]
    edges = [
        (left[1], right[1])
        for left, right in combinations(rows, 2)
        if abs(left[2] - right[2]) <= 3 and set(left[3]) & set(right[3])
    ]
    expected = min_id_components({node for edge in edges for node in edge}, edges)
    buckets = [F.col("buckets")[n] for n in range(3)]
    representatives = find_representatives(
        either.createDataFrame(rows, ITEMS_SCHEMA), buckets, NUMERIC_SIMILARITY
    )
    assert {
        -node: representative
        for node, representative in representatives.frame.collect()
    } == expected


def test_dense_cluster_needs_one_comparison_per_item(spark, monkeypatch):
    pair_counts, filter_pairs = [], linking._passing

    def record_pair_count(pairs, *args):
        pair_counts.append(pairs.rows)
        return filter_pairs(pairs, *args)

    monkeypatch.setattr(linking, "_passing", record_pair_count)
    items = spark.range(5000).selectExpr("id AS node", "id AS first", "id % 4 AS value")
    representatives = find_representatives(
        items, [F.lit(1), F.lit(2)], NUMERIC_SIMILARITY
    )
    assert representatives.frame.groupBy("leader").count().collect() == [(0, 5000)]
    assert pair_counts == [4999, 4999]


def test_long_chain_forms_one_connected_component(spark):
    edges = [*pairwise(range(200)), *((1000, n) for n in range(1001, 1100))]
    components = connected_groups(
        save(spark.createDataFrame(edges, "src long, dst long"))
    ).frame
    stats = (
        components.groupBy("group")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("group")
    )
    assert sorted(stats.collect()) == [(0, 199, 200), (1000, 1099, 100)]
