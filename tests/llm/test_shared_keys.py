"""Tests for counting duplicate keys when most keys are unique."""

from __future__ import annotations

import random
from collections import Counter

from tests.comparison import stages_run
from tests.conftest import create_isolated_session
from wedgework import settings
from wedgework.llm.shared_keys import find_shared_keys

BUCKET_ARRAY_SCHEMA = "bucket array<long>"


def test_each_duplicate_key_is_counted_in_exactly_one_part(spark):
    session = create_isolated_session(spark, {settings.TASK_ROWS: 900})
    rng = random.Random(1)
    keys = [-(1 << 63), 0, *(rng.getrandbits(64) - (1 << 63) for _ in range(3000))]
    key_lists = [[], *([*keys[:2], *rng.sample(keys[2:], 8)] for _ in range(600))]
    parts = find_shared_keys(
        session.createDataFrame(zip(key_lists), BUCKET_ARRAY_SCHEMA).coalesce(2), 3
    )
    counts = Counter(key for key_list in key_lists for key in key_list)
    actual = sorted(tuple(row) for part in parts for row in part.collect())
    assert actual == sorted(item for item in counts.items() if item[1] > 1)


def test_does_not_shuffle_one_row_per_key(spark):
    keys_df = spark.range(50_000).selectExpr("array(id, -1L) AS bucket")
    with stages_run(spark) as stages:
        assert [part.collect() for part in find_shared_keys(keys_df, 1)] == [
            [(-1, 50_000)]
        ]
    assert sum(stage.rows_shuffled for stage in stages) < 5000


def test_empty_input_has_no_shared_keys(spark):
    assert all(
        part.isEmpty()
        for part in find_shared_keys(spark.createDataFrame([], BUCKET_ARRAY_SCHEMA), 2)
    )


def test_hot_keys_are_aggregated_before_shuffle(spark):
    session = create_isolated_session(spark, {settings.HOT_KEY_ROWS: 3200})
    keys_df = session.range(1_000_000, numPartitions=2).selectExpr(
        "xxhash64(id % 100) AS bucket"
    )
    keys_df = keys_df.union(session.range(7).selectExpr("id % 5 AS bucket"))
    with stages_run(session) as stages:
        counts = [
            row["count"]
            for part in find_shared_keys(keys_df, 1)
            for row in part.collect()
        ]
    assert sorted(counts) == [2, 2, *[10_000] * 100]
    assert sum(stage.bytes_shuffled for stage in stages) < 20_000
