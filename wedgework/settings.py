"""Size thresholds for tuning physical plans. They do not affect results.

Each is read from the Spark session, so it can be set with ``--conf`` like any other option.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.wedgework.broadcastBytes"
HOT_KEY_ROWS = "spark.wedgework.hotKeyRows"
TASK_ROWS = "spark.wedgework.taskRows"

_DEFAULTS = {BROADCAST_BYTES: 32 << 20, HOT_KEY_ROWS: 100_000, TASK_ROWS: 3_000_000}

# Below this row count, task startup overhead outweighs the gain from parallelism.
_MIN_TASK_ROWS = 20_000


def _get_int_setting(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured table size to broadcast, in bytes; 0 if broadcasts are off."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return _get_int_setting(spark, BROADCAST_BYTES)


def get_required_broadcast_threshold(spark: SparkSession) -> int:
    """Return the byte limit for algorithms that require a broadcast and send it in chunks."""
    return max(1, _get_int_setting(spark, BROADCAST_BYTES))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return _get_int_setting(spark, HOT_KEY_ROWS)


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows that one task may hold in memory."""
    return _get_int_setting(spark, TASK_ROWS)


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Estimate the partitions needed to use the cores and stay within :func:`task_rows`."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _MIN_TASK_ROWS)
    )
    return max(1, parallelism, math.ceil(num_rows / task_rows(spark)))
