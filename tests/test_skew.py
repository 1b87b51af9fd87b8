"""Test skew handling: hot keys are split, large tables are never broadcast, and results are unchanged."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

import wedgework as ww
from tests.comparison import data_dir
from tests.conftest import create_isolated_session
from tests.samples import frame, rows
from wedgework import settings
from wedgework.operators.ranking import running_sum, with_sliced_position
from wedgework.operators.skew import (
    KeySizes,
    JoinSide,
    balanced_join,
    lookup,
    tiled_join,
    tiled_self_join,
)
from wedgework.plans.inputs import load_follow_graph
from wedgework.sources.scratch import save

# Key 0 holds a third of the rows.
SKEWED_ROWS = [(0 if n % 3 == 0 else n % 50, n) for n in range(300)]


def capture_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def largest_partition_share(df) -> float:
    partition_sizes = Counter(
        df.select(F.spark_partition_id(), *df.columns).toArrow()[0].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture(scope="module")
def unmerged(spark):
    """Return a session with 16 shuffle partitions and AQE disabled, so none are coalesced or split."""
    conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 16,
        settings.BROADCAST_BYTES: 0,
        settings.HOT_KEY_ROWS: 100,
        settings.TASK_ROWS: 10_000,
    }
    return create_isolated_session(spark, conf)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(cluster, how):
    left_df = frame(cluster, [*SKEWED_ROWS, (None, 1), (0, 3)], "key long, x long")
    right_df = frame(
        cluster, [(0, n) for n in range(20)] + [(1, 1), (77, 7)], "key long, y long"
    )
    joined_df = balanced_join(
        JoinSide(left_df, hot="count"), JoinSide(right_df, hot="count"), ["key"], how
    )
    assert rows(joined_df) == rows(left_df.join(right_df, "key", how))


def test_hot_key_is_distributed_across_partitions(unmerged):
    facts_df = unmerged.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS x"
    )
    lookup_df = unmerged.range(30_000).toDF("key")
    assert (
        largest_partition_share(facts_df.join(lookup_df.hint("merge"), "key")) > 1 / 3
    )
    assert largest_partition_share(lookup(facts_df, JoinSide(lookup_df), ["key"])) < 0.1
    assert (
        largest_partition_share(
            KeySizes.count(facts_df, ["key"]).cluster(facts_df, ["key"])
        )
        < 0.1
    )


def test_tiled_self_join_splits_large_group(unmerged):
    members_df = unmerged.range(700).selectExpr("if(id < 600, 0, id) AS key", "id")
    pairs_df = tiled_self_join(members_df, "key", KeySizes.count(members_df, ["key"]))
    assert pairs_df.count() == pairs_df.distinct().count() == 600**2 + 100
    assert largest_partition_share(pairs_df) < 0.2


def test_tiled_join_splits_key_skewed_on_both_sides(cluster):
    left_df, right_df = (
        frame(cluster, SKEWED_ROWS[n:], f"key long, value{n} long") for n in (0, 70)
    )
    joined_df = tiled_join(left_df, right_df, ["key"])
    expected = [
        (key, a, b)
        for key, a in SKEWED_ROWS
        for right_key, b in SKEWED_ROWS[70:]
        if key == right_key
    ]
    assert rows(joined_df) == sorted(expected)
    assert largest_partition_share(joined_df) < 0.1


def test_lookup_broadcasts_only_tables_known_to_be_small(spark, capsys):
    session = create_isolated_session(spark, {settings.BROADCAST_BYTES: 100_000})
    facts_df = session.range(10).toDF("key")
    small = save(facts_df.withColumn("text", F.lit("x")))
    # This table is just as small on disk, so Spark would auto-broadcast it.
    large = save(facts_df.withColumn("text", F.repeat(F.lit("x"), 50_000)))
    assert "BroadcastHashJoin" in capture_query_plan(
        lookup(facts_df, JoinSide.of(small), ["key"]), capsys
    )
    assert "Broadcast" not in capture_query_plan(
        lookup(facts_df, JoinSide.of(large), ["key"]), capsys
    )
    assert "Broadcast" not in capture_query_plan(
        lookup(facts_df, JoinSide(small.frame), ["key"]), capsys
    )


def test_running_sum_accumulates_across_slices(cluster):
    records = [(0 if n % 3 else n % 40, n) for n in range(900)]
    numbers_df = frame(cluster, records, "key long, n long")
    hot_keys = KeySizes.count(numbers_df, ["key"]).hot(["key"])
    expected = []
    for key in range(40):
        values = sorted((n for k, n in records if k == key), reverse=True)
        expected += [
            (key, n, running_total)
            for n, running_total in zip(values, accumulate(values))
        ]
    result_df = running_sum(
        numbers_df, ["key"], [F.desc("n")], F.col("n"), name="so_far", hot=hot_keys
    )
    assert rows(result_df) == sorted(expected)
    assert (
        with_sliced_position(numbers_df, 900, ["n"]).filter("position = n").count()
        == 900
    )


def test_triangle_count_prunes_columns_and_avoids_python_udfs(either, capsys):
    graph = load_follow_graph(either, data_dir("sf0.001"))
    for step_df in (
        graph.roughly_oriented(),
        graph.oriented(),
        ww.ForwardIndex.of(graph).count(),
    ):
        plan = capture_query_plan(step_df, capsys)
        for forbidden in ("Python", "Arrow", "Cartesian", "NestedLoop", "followed_at"):
            assert forbidden not in plan
