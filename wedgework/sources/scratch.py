"""Intermediate results, written as Parquet under the session's ``spark.checkpoint.dir``.

A written table cuts the lineage and outlives any executor. It also comes with its exact size,
which is what every broadcast in this library is checked against. Scratch tables are removed when
the application ends, or earlier through :func:`scratch_scope` and :meth:`Saved.replace`.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wedgework.functions.numbers import total
from wedgework.functions.rows import row_bytes
from wedgework.session import with_option
from wedgework.sources.files import HadoopPath, TempPath

_WRITE_OPTIONS = {
    # Vertex ids rarely repeat within a page, so dictionary encoding would be wasted work.
    "parquet.enable.dictionary": "false",
    # On a mounted directory, Hadoop may spawn a process for each file it creates. Skip the
    # _SUCCESS marker and use Parquet's page checksums instead of separate checksum files.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_READ_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}

_application_folders: dict[tuple[str, str], TempPath] = {}
_scope_folder: ContextVar[TempPath | None] = ContextVar("scope_folder", default=None)


@dataclass(frozen=True)
class MaterializedTable:
    """A stored table with its row count, in-memory size in bytes, and any additional metrics."""

    frame: DataFrame
    rows: int
    bytes: int
    metrics: dict[str, Any]
    folder: TempPath | None = None

    def replace(self, next_df: DataFrame, **metrics: Column) -> MaterializedTable:
        """Materialize the next iteration's state, then delete this table's scratch files."""
        next_table = save(next_df, **metrics)
        if self.folder is not None:
            self.folder.remove()
        return next_table


def save(frame: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize ``frame``, computing the aggregates in ``metrics`` in the same pass."""
    return _materialize_under(_get_scratch_folder(frame.sparkSession), frame, **metrics)


def _materialize_under(
    parent: HadoopPath, frame: DataFrame, /, **metrics: Column
) -> MaterializedTable:
    spark = frame.sparkSession
    table_dir = TempPath(parent, "table")
    observation = Observation()
    observed_df = frame.observe(observation, *_build_metric_columns(frame, metrics))
    observed_df.write.options(**_WRITE_OPTIONS).parquet(str(table_dir))
    stats = dict(observation.get)
    stored_df = (
        spark.read.schema(frame.schema).options(**_READ_OPTIONS).parquet(str(table_dir))
    )
    return MaterializedTable(
        stored_df, stats.pop("rows"), stats.pop("bytes"), stats, table_dir
    )


def measure(frame: DataFrame, **metrics: Column) -> MaterializedTable:
    """Compute the same statistics as :func:`save` for a table that is already stored."""
    stats = frame.agg(*_build_metric_columns(frame, metrics)).first().asDict()
    return MaterializedTable(frame, stats.pop("rows"), stats.pop("bytes"), stats)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that does not exist yet."""
    return f"{_get_scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[..., MaterializedTable]]:
    """On exit, delete the scratch tables that this thread created inside the block.

    Results computed in the block must be written out before it exits. This also applies to tables
    that a ``Graph`` first materializes there. Yields a function like :func:`save` for tables that
    must outlive the block.
    """
    parent_dir = _get_scratch_folder(spark)
    scope_dir = TempPath(parent_dir, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield partial(_materialize_under, parent_dir)
    finally:
        _scope_folder.reset(token)
        scope_dir.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete the shuffle files of each job in the block as soon as that job ends.

    Otherwise they remain until the next garbage collection, so a chain of large materialized
    steps would keep all of its shuffle files on disk at once.
    """
    return with_option(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def _build_metric_columns(frame: DataFrame, metrics: dict[str, Column]) -> list[Column]:
    size_metrics = {"rows": F.count("*"), "bytes": total(row_bytes(frame.schema))}
    return [expr.alias(name) for name, expr in (size_metrics | metrics).items()]


def _get_scratch_folder(spark: SparkSession) -> TempPath:
    if (scope_dir := _scope_folder.get()) is not None:
        return scope_dir
    shared_dir = _shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _application_folders:
        app_dir = TempPath(HadoopPath(spark, shared_dir), "wedgework")
        app_dir.make_until_exit()
        _application_folders[cache_key] = app_dir
    return _application_folders[cache_key]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
