"""Skew-aware joins for data in which one key holds a large share of the rows.

In a follower graph, a single hub can be an endpoint of a third of all edges. Adaptive query
execution (AQE) cannot split such a key when a join input is an aggregate, or when the skew is in
the join output. Keys are therefore counted first, and only the hot keys are salted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.functions.numbers import total
from wedgework.functions.rows import fixed_width, pooled
from wedgework.sources.scratch import MaterializedTable, measure, save

# A hot key must hold over 1/MAX_HOT_KEYS of all rows, which caps the length of a hot key list.
MAX_HOT_KEYS = 100_000
MAX_SHARDS = 20_000

# Each Bloom filter slot consists of these 64-bit words, and a key sets one bit in each.
_SLOT_WORDS = ("_bits0", "_bits1", "_bits2")
_SLOT_BYTES = 40
# The false positive rate is under 1% at the target keys per slot, and near 100% at the maximum.
_KEYS_PER_SLOT, _MOST_KEYS_PER_SLOT = 12, 256

HotKeyLists = Sequence[DataFrame | None] | Literal["count"]


@dataclass(frozen=True)
class JoinSide:
    """One input of :func:`balanced_join`, with its size and skew metadata.

    ``bytes`` is an upper bound on its size, or None if unknown. ``hot`` holds results of
    :meth:`KeySizes.hot`: a join key is salted if it appears in all of these lists.
    Leave it empty for a side with unique keys, or pass ``"count"`` to detect hot keys at join time.
    """

    frame: DataFrame
    bytes: int | None = None
    hot: HotKeyLists = ()

    @classmethod
    def of(cls, table: MaterializedTable, hot: HotKeyLists = ()) -> JoinSide:
        return cls(table.frame, table.bytes, hot)

    @classmethod
    def at_most(cls, df: DataFrame, max_rows: int, hot: HotKeyLists = ()) -> JoinSide:
        """Create a join side, bounding its size from ``max_rows`` if all columns are fixed-width."""
        row_bytes = fixed_width(df.schema)
        return cls(df, None if row_bytes is None else max_rows * row_bytes, hot)

    def fits(self) -> bool:
        """Return whether this side is known to be small enough to broadcast."""
        broadcast_threshold = settings.broadcast_bytes(self.frame.sparkSession)
        return self.bytes is not None and self.bytes < broadcast_threshold

    def hot_lists(self, on: Sequence[str]) -> list[DataFrame]:
        """Return the hot key lists to salt by, or an empty list if no key can be hot."""
        hot_key_lists = (
            [KeySizes.count(self.frame, on).hot(on)]
            if self.hot == "count"
            else self.hot
        )
        return (
            [] if any(keys is None for keys in hot_key_lists) else list(hot_key_lists)
        )


def balanced_join(
    left: JoinSide, right: JoinSide, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two sides, broadcasting one if it is known to be small, or else salting hot keys.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Only an inner join can also broadcast
    the left side or salt the hot keys of the right. Identical rows get the same salt, so a side
    with many duplicates of one row should be aggregated first.
    """
    join_keys = list(on)
    if (
        how == "inner"
        and left.fits()
        and (right.bytes is None or left.bytes < right.bytes)
    ):
        return F.broadcast(left.frame).join(right.frame, join_keys)
    if right.fits():
        return left.frame.join(F.broadcast(right.frame), join_keys, how)

    left_df = left.frame
    right_df = right.frame
    salt_cols = []
    if hot := left.hot_lists(join_keys):
        salt_cols.append("_left_salt")
        left_df = _salt_rows(left_df, hot, salt_cols[-1])
        right_df = _replicate_rows(right_df, hot, salt_cols[-1])
    if how == "inner" and (hot := right.hot_lists(join_keys)):
        salt_cols.append("_right_salt")
        left_df = _replicate_rows(left_df, hot, salt_cols[-1])
        right_df = _salt_rows(right_df, hot, salt_cols[-1])
    # A sort-merge join can spill, and the hint stops Spark from broadcasting on a size estimate.
    return left_df.join(right_df.hint("merge"), join_keys + salt_cols, how).drop(
        *salt_cols
    )


def _salt_rows(df: DataFrame, hot: Sequence[DataFrame], salt_col: str) -> DataFrame:
    """Assign each row to a shard of its key by hashing the row, so retries are deterministic."""
    with_shards, num_shards = _with_shard_count(df, hot)
    shard_id = F.when(
        num_shards > 1, F.pmod(F.xxhash64(*df.columns), num_shards)
    ).otherwise(0)
    return with_shards.select(*df.columns, shard_id.alias(salt_col))


def _replicate_rows(
    df: DataFrame, hot: Sequence[DataFrame], salt_col: str
) -> DataFrame:
    """Replicate each row to every shard of its key. A key that is not hot has a single shard."""
    with_shards, num_shards = _with_shard_count(df, hot)
    shard_ids = F.explode(F.sequence(F.lit(0).cast("long"), num_shards - 1))
    return with_shards.select(*df.columns, shard_ids.alias(salt_col))


def _with_shard_count(
    df: DataFrame, hot: Sequence[DataFrame]
) -> tuple[DataFrame, Column]:
    shard_cols = [f"_shards_{i}" for i in range(len(hot))]
    for name, hot_keys in zip(shard_cols, hot):
        df = df.join(
            hot_keys.withColumnRenamed("shards", name), hot_keys.columns[:-1], "left"
        )
    return df, F.least(
        F.lit(MAX_SHARDS), *(F.coalesce(name, F.lit(1)) for name in shard_cols)
    )


@dataclass(frozen=True)
class KeySizes:
    """A materialized table of row counts per key: the key columns, followed by the count."""

    table: MaterializedTable

    @classmethod
    def of(cls, sizes: DataFrame) -> KeySizes:
        """Materialize ``sizes`` and collect its metrics."""
        return cls(save(sizes, **_size_metrics(sizes.columns[-1])))

    @classmethod
    def of_stored(cls, sizes: DataFrame) -> KeySizes:
        """Collect metrics without materializing ``sizes``, for a table that is cheap to reread."""
        return cls(measure(sizes, **_size_metrics(sizes.columns[-1])))

    @classmethod
    def count(cls, df: DataFrame, keys: Sequence[str]) -> KeySizes:
        """Count the rows per key. Partial aggregation keeps the count itself free of skew."""
        return cls.of(df.groupBy(*keys).count())

    @property
    def frame(self) -> DataFrame:
        return self.table.frame

    @property
    def total(self) -> int:
        return self.table.metrics["total"]

    @property
    def largest(self) -> int:
        return self.table.metrics["largest"] or 0

    @property
    def has_hot_keys(self) -> bool:
        return self.largest > self._threshold

    @property
    def _threshold(self) -> int:
        return max(
            settings.get_hot_key_threshold(self.frame.sparkSession),
            self.total // MAX_HOT_KEYS,
        )

    def hot(self, on: Sequence[str]) -> DataFrame | None:
        """Return the hot keys as a broadcast table ``(*on, shards)``, or None if there are none."""
        if not self.has_hot_keys:
            return None
        hot_sizes = self.frame.toDF(*on, "_size").filter(
            F.col("_size") > self._threshold
        )
        num_shards = F.ceil(
            F.col("_size") / settings.get_hot_key_threshold(self.frame.sparkSession)
        )
        return F.broadcast(hot_sizes.select(*on, num_shards.alias("shards")))

    def cluster(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Repartition by key, salting hot keys to spread them across several partitions."""
        hot = self.hot(on)
        if hot is None:
            return df.repartition(*on)
        return _salt_rows(df, [hot], "_salt").repartition(*on, "_salt").drop("_salt")

    def lookup(
        self, df: DataFrame, values: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df``, which has these key sizes, to at most one ``values`` row per counted key."""
        value_bytes = fixed_width(values.drop(*on).schema)
        max_bytes = (
            None
            if value_bytes is None
            else self.table.bytes + self.table.rows * value_bytes
        )
        return balanced_join(
            JoinSide(df, hot=[self.hot(on)]), JoinSide(values, max_bytes), on, how
        )


def _size_metrics(size_col: str) -> dict[str, Column]:
    return {
        "total": total(size_col),
        "largest": F.max(size_col),
        "squares": total(F.pow(size_col, 2)),
    }


def lookup(
    df: DataFrame,
    values: JoinSide,
    on: Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-one join, counting keys to detect skew unless ``values`` can be broadcast.

    If ``df`` is expensive to compute twice, pass a cheap table with the same keys as ``keys_like``.
    """
    key_source = df if keys_like is None else keys_like
    hot = [] if values.fits() else [KeySizes.count(key_source, on).hot(on)]
    return balanced_join(JoinSide(df, hot=hot), values, on, how)


def with_group_totals(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add aggregates by a non-null key, like a window but without sending a group to one task."""
    materialized = save(df).frame
    group_totals = save(
        materialized.groupBy(key).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return lookup(materialized, JoinSide.of(group_totals), [key])


def matching(df: DataFrame, keys: JoinSide) -> DataFrame:
    """Semi-join a table with one row per key to ``keys``, in one scan if they can be broadcast."""
    filter_keys = keys if keys.fits() else JoinSide(keys.frame.distinct())
    return balanced_join(JoinSide(df), filter_keys, keys.frame.columns, "semi")


def bloom_split(df: DataFrame, keys: JoinSide) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that cannot.

    The Bloom filter uses a few bits per key and never exceeds the broadcast threshold. Its false
    positive rate rises as it fills, until every row passes.
    """
    key_cols = keys.frame.columns
    broadcast_threshold = settings.broadcast_bytes(df.sparkSession)
    max_keys = (keys.bytes or 0) // (8 * (1 + len(key_cols)))
    num_slots = min(max_keys // _KEYS_PER_SLOT + 1, broadcast_threshold // _SLOT_BYTES)
    if keys.bytes is None or max_keys >= num_slots * _MOST_KEYS_PER_SLOT:
        return df, df.limit(0)

    key_hash = F.xxhash64(*key_cols)
    slot = F.coalesce(
        F.pmod(F.shiftright(key_hash, 6 * len(_SLOT_WORDS)), F.lit(num_slots)), F.lit(0)
    )
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(len(_SLOT_WORDS))
    )
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]
    # Cast the keys first, since equal values of different types have different hashes.
    cast_keys = keys.frame.select(
        *(F.col(n).try_cast(df.schema[n].dataType) for n in key_cols)
    )
    words = (F.bit_or(mask).alias(word) for word, mask in zip(_SLOT_WORDS, bit_masks))
    bloom_filter = F.broadcast(cast_keys.groupBy(slot.alias("_slot")).agg(*words))
    might_contain = F.col("_slot") == slot
    for word, mask in zip(_SLOT_WORDS, bit_masks):
        might_contain &= F.col(word).bitwiseAND(mask) != 0
    return df.join(bloom_filter, might_contain, "semi"), df.join(
        bloom_filter, might_contain, "anti"
    )


def bloom_prefilter(df: DataFrame, keys: JoinSide) -> DataFrame:
    """Return the rows that match ``keys``, plus any false positives; see :func:`bloom_split`."""
    return bloom_split(df, keys)[0]


def sparse_left_join(left: JoinSide, right: JoinSide, on: Sequence[str]) -> DataFrame:
    """Run a left join in which few rows match, skipping the shuffle for most unmatched rows."""
    if right.fits():
        return balanced_join(left, right, on, "left")
    candidates, unmatched = bloom_split(
        left.frame, JoinSide(right.frame.select(*on), right.bytes)
    )
    return pooled(
        balanced_join(replace(left, frame=candidates), right, on, "left"), unmatched
    )


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join two tables that are cheap to read, on keys that may be skewed in both.

    Such a key yields the Cartesian product of its rows, far more than either input size suggests.
    The keys are therefore counted, and each key's pairs split into square tiles that fit one task.
    """
    spark = left.sparkSession
    tile_cols = ["_left_tile", "_right_tile"]
    counts = (
        pooled(left.selectExpr(*on, "1 AS _left"), right.selectExpr(*on, "1 AS _right"))
        .groupBy(*on)
        .agg(*(F.count(side).alias(side) for side in ("_left", "_right")))
        .filter("_left > 0 AND _right > 0")
        .withColumn("_size", F.greatest("_left", "_right"))
    )
    counts = save(
        counts, pairs=total(F.expr("double(_left) * _right")), **_size_metrics("_size")
    )
    hot = KeySizes(replace(counts, frame=counts.frame.select(*on, "_size"))).hot(on)
    tile_side = math.isqrt(settings.task_rows(spark))
    num_partitions = settings.estimate_num_partitions(
        spark, math.ceil(counts.metrics["pairs"])
    )

    def partition_by_tile(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_tiles, num_other_tiles = (
            F.ceil(F.col(side) / tile_side) for side in (this_side, other_side)
        )
        return (
            balanced_join(JoinSide(df, hot=[hot]), JoinSide.of(counts), on)
            .select(
                *df.columns,
                F.pmod(F.hash(*df.columns), num_tiles).alias(f"{this_side}_tile"),
                F.explode(F.sequence(F.lit(0), num_other_tiles - 1)).alias(
                    f"{other_side}_tile"
                ),
            )
            .repartition(num_partitions, *on, *tile_cols)
        )

    left = partition_by_tile(left, "_left", "_right")
    right = partition_by_tile(right, "_right", "_left")
    return left.join(right.hint("merge"), [*on, *tile_cols]).drop(*tile_cols)


def tiled_self_join(df: DataFrame, key: str, sizes: KeySizes) -> DataFrame:
    """Self-join ``df`` on ``key``, returning each other column ``x`` as ``src_x`` and ``dst_x``.

    The output is quadratic in the group size, so callers should bound their groups first, e.g. by
    degree ordering. Groups that are still large are split into square tiles that each fit one task.
    """
    value_cols = [name for name in df.columns if name != key]
    pair_count = math.ceil(sizes.table.metrics["squares"])
    tile_side = math.isqrt(settings.task_rows(df.sparkSession))
    tile_cols = ["_row_tile", "_column_tile"] if sizes.largest > tile_side else []
    if tile_cols:
        large_groups = sizes.frame.toDF(key, "_size").filter(F.col("_size") > tile_side)
        df = balanced_join(
            JoinSide(df, hot=[sizes.hot([key])]),
            JoinSide.at_most(
                large_groups, min(sizes.total // tile_side, pair_count // tile_side**2)
            ),
            [key],
            "left",
        ).fillna({"_size": 1})

    def build_join_side(prefix: str, tile_names: list[str]) -> DataFrame:
        num_tiles = F.ceil(F.col("_size") / tile_side)
        tile_id = F.pmod(F.xxhash64(*value_cols), num_tiles)
        all_tile_ids = F.explode(F.sequence(F.lit(0).cast("long"), num_tiles - 1))
        tile_exprs = (
            tile.alias(name) for name, tile in zip(tile_names, (tile_id, all_tile_ids))
        )
        return df.select(
            key, *(F.col(name).alias(prefix + name) for name in value_cols), *tile_exprs
        )

    # An explicit partition count keeps AQE from coalescing partitions based on input size.
    num_partitions = settings.estimate_num_partitions(df.sparkSession, pair_count)
    left = build_join_side("src_", tile_cols).repartition(
        num_partitions, key, *tile_cols
    )
    right = build_join_side("dst_", tile_cols[::-1]).repartition(
        num_partitions, key, *tile_cols
    )
    return left.join(right.hint("merge"), [key, *tile_cols]).drop(*tile_cols)
