"""Duplicate counting for 64-bit keys that are mostly unique.

A regular aggregation would insert each key into two hash tables and shuffle it as a row. Instead,
keys are hashed into bins, shuffled as arrays and counted by sorting each bin. Hot keys would skew
their bins, so they use a regular aggregation, which combines duplicates before the shuffle. Hot
keys are detected by sampling, but counts are exact on both paths.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wedgework import settings
from wedgework.operators.skew import KeySizes

# Spark buffers lists for this many groups per task before falling back to sort-based aggregation.
_BINS_PER_TASK = 128

# Expected number of sampled occurrences for a key right at the hot key threshold.
_HOT_KEY_SAMPLE_HITS = 32


def find_shared_keys(table: DataFrame, num_parts: int) -> Iterator[DataFrame]:
    """Yield ``(bucket, count)`` for duplicate keys, split by hash into ``num_parts`` DataFrames.

    The input ``bucket`` column holds a key or an array of keys. The table is scanned several times.
    """
    is_array = isinstance(table.schema["bucket"].dataType, ArrayType)
    keys = table.select(F.explode("bucket").alias("bucket") if is_array else "bucket")
    num_bins = (
        _BINS_PER_TASK
        * keys.count()
        // (num_parts * settings.task_rows(table.sparkSession))
        + 1
    )
    hot_keys = _find_hot_keys(keys)
    for part in range(num_parts):
        part_keys = keys.filter(F.pmod(F.xxhash64("bucket"), F.lit(num_parts)) == part)
        if hot_keys is None:
            yield _count_duplicate_keys(part_keys, num_bins)
        else:
            hot_counts = (
                part_keys.join(hot_keys, "bucket", "semi")
                .groupBy("bucket")
                .count()
                .filter("count > 1")
            )
            yield _count_duplicate_keys(
                part_keys.join(hot_keys, "bucket", "anti"), num_bins
            ).union(hot_counts)


def _find_hot_keys(keys: DataFrame) -> DataFrame | None:
    scale = max(
        1, settings.get_hot_key_threshold(keys.sparkSession) // _HOT_KEY_SAMPLE_HITS
    )
    sample_counts = (
        keys.sample(1 / scale, seed=0).groupBy("bucket").count().filter("count > 1")
    )
    return KeySizes.of(sample_counts.withColumn("count", F.col("count") * scale)).hot(
        ["bucket"]
    )


def _count_duplicate_keys(keys: DataFrame, num_bins: int) -> DataFrame:
    return (
        keys.groupBy(F.pmod(F.hash("bucket"), F.lit(num_bins)).alias("pile"))
        .agg(F.sort_array(F.collect_list("bucket")).alias("bucket"))
        .withColumn("next", F.slice("bucket", 2, F.array_size("bucket")))
        .select("pile", F.inline(F.arrays_zip("bucket", "next")))
        .filter("bucket = next")
        # Rows are already partitioned by bin, so this aggregation needs no extra shuffle.
        .groupBy("pile", "bucket")
        .agg((F.count("*") + 1).alias("count"))
        .drop("pile")
    )
