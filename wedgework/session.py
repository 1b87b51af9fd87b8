"""Recommended Spark options. The library works in any session and leaves its config unchanged."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_OPTIONS = {
    # Edge rows are small but expensive to process, so even a small partition justifies a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "512k",
    # Iterative algorithms reuse more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(name: str = "wedgework") -> SparkSession.Builder:
    """Return a builder with the recommended options. The caller sets the master and resources."""
    return SparkSession.builder.appName(name).config(map=RECOMMENDED_OPTIONS)


@contextmanager
def with_option(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a session option for jobs run inside the block, restoring its previous value on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
