"""Versioned Parquet tables under one root directory, with atomic multi-table commits.

Incremental jobs need three things from their output: a batch must write only what it changes,
several tables must be updated atomically, and an interrupted run must leave the last version
readable. A commit therefore writes its changed rows to new folders, and then publishes a small
manifest that lists the folders of every table::

    <root>/_versions/0000000007.json
    <root>/degrees/0000000000-<unique>/    base: all rows as of version 0
    <root>/degrees/0000000007-<unique>/    delta: the rows upserted or deleted in version 7

Large folders are partitioned by a hash bucket of the vertex column, so a small batch reads only the
buckets it touches. Committed folders are never overwritten or removed. The store supports one writer
at a time and any number of readers.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wedgework import settings
from wedgework.operators.skew import (
    JoinSide,
    balanced_join,
    matching,
    bloom_prefilter,
    sparse_left_join,
)
from wedgework.sources.files import HadoopPath, TempPath

DELETED = "deleted"

# Once a table has this many folders, its next commit compacts them first.
MAX_FOLDERS = 32
# Compaction skips the base folder while it is at least this many times the size of all deltas.
_LARGE_BASE = 10

# A folder's bucket count is a power of two, capped at this value.
MAX_BUCKETS = 4096
_BUCKETS_PER_TASK = 4

# Vertex ids rarely use all 64 bits, and only an entropy coder compresses the unused bits away.
_WRITE_OPTIONS = {"compression": "zstd"}


@dataclass(frozen=True)
class Table:
    """The name and schema of a stored table.

    Rows committed to a table without a ``key`` are appended. Otherwise they are upserted, replacing
    all stored rows with the same key; a row whose ``deleted`` column is true is a tombstone that
    only deletes them. ``unique`` declares one row per key, which lets readers skip hot key
    detection. ``vertex`` names the 64-bit column that a :class:`View` uses for lookups.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    unique: bool = True
    vertex: str | None = None


class CountedRows(NamedTuple):
    """A DataFrame to commit with a known row count, which avoids writing a large table twice."""

    frame: DataFrame
    rows: int


class _Folder(NamedTuple):
    name: str
    rows: int
    buckets: int = 1
    empty_buckets: Sequence[int] = ()

    def parts(self, bucket_ids: Iterable[int]) -> list[str]:
        """Return the paths for bucket ids below :data:`MAX_BUCKETS`, without listing other paths."""
        if self.buckets == 1:
            return [self.name]
        selected = {bucket_id % self.buckets for bucket_id in bucket_ids} - set(
            self.empty_buckets
        )
        return [f"{self.name}/bucket={bucket_id}" for bucket_id in sorted(selected)]


class Store:
    """A snapshot of the tables under ``root``, taken on opening and advanced by its own commits."""

    version: int
    """The snapshot's version number, starting at 0; -1 before the first commit."""
    batch_id: int
    """The id of the last micro-batch committed by a stream; -1 if there is none."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopPath(spark, root)
        self.version = self._latest_version()
        self.batch_id = -1
        self._tables: dict[str, list[_Folder]] = {}
        if self.version >= 0:
            manifest = json.loads(self._manifest(self.version).read_text())
            self.batch_id = manifest["batch_id"]
            for name, folders in manifest["tables"].items():
                self._tables[name] = [_Folder(*folder) for folder in folders]

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been part of a commit."""
        return table.name in self._tables

    def read(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written.

        ``keys`` is broadcast, and filters on the table's ``vertex`` and any additional key columns.
        """
        folders = self._tables.get(table.name, [])
        if keys is None:
            latest_df = self._newest_rows(table, folders)
        else:
            latest_df = self._newest_matches(table, folders, keys)
        return _drop_tombstones(latest_df)

    def read_sifted(self, table: Table, keys: JoinSide | None = None) -> DataFrame:
        """Return a superset of the current rows for ``keys``, which may be too large to broadcast.

        Without keys, return all rows, shuffling little more than the changed ones.
        """
        folders = self._tables.get(table.name, [])
        return _drop_tombstones(
            self._newest_rows(table, folders, keys, sparse=keys is None)
        )

    def view(self, table: Table, where: Column | str = "true") -> View:
        return View(self, table, where)

    def commit(
        self,
        changes: Mapping[Table, DataFrame | CountedRows],
        *,
        batch_id: int | None = None,
        expected_rows: Mapping[Table, int] | None = None,
    ) -> None:
        """Apply the changes atomically: an interrupted run leaves every table unchanged.

        The commit fails if the row count written to a table differs from its ``expected_rows``.
        """

        @inheritable_thread_target(self.spark)
        def write_table(table: Table) -> tuple[str, list[_Folder]]:
            change = changes[table]
            df, row_count = change if isinstance(change, CountedRows) else (change, 0)
            written = self._write(table, df, self.version + 1, row_count)
            if (
                expected := (expected_rows or {}).get(table, written.rows)
            ) != written.rows:
                raise ValueError(
                    f"wrote {written.rows} rows to {table.name} instead of {expected}"
                )
            return table.name, [
                folder for folder in (*self._merged(table), written) if folder.rows
            ]

        with ThreadPoolExecutor() as pool:
            tables = self._tables | dict(pool.map(write_table, changes))
        batch_id = self.batch_id if batch_id is None else batch_id
        with self._manifest(self.version + 1).published() as staging_path:
            staging_path.write_text(
                json.dumps({"batch_id": batch_id, "tables": tables})
            )
        self.version, self.batch_id, self._tables = self.version + 1, batch_id, tables

    def unused_folders(self) -> list[str]:
        """List folders left by older versions or failed runs. Safe to delete while no job runs."""
        return [
            f"{self.root}/{table}/{name}"
            for table, folders in self._tables.items()
            for name in (self.root / table).names()
            if name not in {folder.name for folder in folders}
        ]

    def _manifest(self, version: int) -> HadoopPath:
        return self.root / f"_versions/{version:010d}.json"

    def _latest_version(self) -> int:
        """Binary search for the latest version. Versions have no gaps, so no listing is needed."""
        bound = 1
        while self._manifest(bound).exists():
            bound *= 2
        return (
            bisect_left(
                range(bound), True, key=lambda n: not self._manifest(n).exists()
            )
            - 1
        )

    def _newest_rows(
        self,
        table: Table,
        folders: list[_Folder],
        keys: JoinSide | None = None,
        sparse: bool = False,
    ) -> DataFrame:
        """Return the latest rows for each key across ``folders``, including tombstones."""
        df = self._scan(table, folders)
        if keys is not None:
            df = bloom_prefilter(df, keys)
        columns = df.columns[:-1]
        if table.key and len(folders) > 1:
            deltas_by_key = self._scan(table, folders[1:]).groupBy(*table.key)
            latest_versions = deltas_by_key.agg(F.max("_version").alias("_newest"))
            delta_rows = sum(folder.rows for folder in folders[1:])
            sides = JoinSide(df, hot=() if table.unique else "count"), JoinSide.at_most(
                latest_versions, delta_rows
            )
            # While the deltas are small, the rest of the table is scanned without a shuffle.
            if sparse and 2 * delta_rows < folders[0].rows:
                df = sparse_left_join(*sides, table.key)
            else:
                df = balanced_join(*sides, table.key, "left")
            df = df.filter("_version >= coalesce(_newest, 0)")
        return df.select(*columns)

    def _newest_matches(
        self, table: Table, folders: list[_Folder], keys: DataFrame
    ) -> DataFrame:
        """Return the latest rows for ``keys``, filtering first so that only matches are shuffled."""
        bucket_ids = range(MAX_BUCKETS)
        if any(folder.buckets > 1 for folder in folders):
            bucket_ids = keys.agg(
                F.collect_set(_bucket_id(table, MAX_BUCKETS))
            ).first()[0]
        scanned_df = self._scan(table, folders, bucket_ids)
        matched_df = scanned_df.join(F.broadcast(keys), keys.columns, "semi")
        if table.key and len(folders) > 1:
            latest_version = F.max("_version").over(Window.partitionBy(*table.key))
            matched_df = matched_df.withColumn("_newest", latest_version).filter(
                "_version = _newest"
            )
        return matched_df.select(*scanned_df.columns[:-1])

    def _scan(
        self,
        table: Table,
        folders: list[_Folder],
        bucket_ids: Iterable[int] = range(MAX_BUCKETS),
    ) -> DataFrame:
        schema = f"{table.schema}, {DELETED} boolean, _version long"
        subdirs = [subdir for folder in folders for subdir in folder.parts(bucket_ids)]
        if not subdirs:
            return self.spark.range(0).select().to(StructType.fromDDL(schema)).limit(0)
        paths = (f"{self.root}/{table.name}/{subdir}" for subdir in subdirs)
        return self.spark.read.schema(schema).parquet(*paths)

    def _merged(self, table: Table) -> list[_Folder]:
        """Return the table's folders, compacting them once they reach :data:`MAX_FOLDERS`."""
        folders = self._tables.get(table.name, [])
        if len(folders) < MAX_FOLDERS:
            return folders
        base, *deltas = folders
        if base.rows < _LARGE_BASE * sum(folder.rows for folder in deltas):
            return [self._write(table, self.read(table), self.version)]
        return [
            base,
            self._write(table, self._newest_rows(table, deltas), self.version),
        ]

    def _write(
        self, table: Table, rows: DataFrame, version: int, expected_rows: int = 0
    ) -> _Folder:
        rows = rows.select(
            *(
                F.col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(table.schema)
            ),
            DELETED if DELETED in rows.columns else F.lit(False).alias(DELETED),
        )
        if self._needs_buckets(table, expected_rows):
            return self._write_buckets(table, rows, version, expected_rows)
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        unbucketed_path = TempPath(self.root / table.name, f"{version:010d}")
        _with_version(observed_df, version).write.options(**_WRITE_OPTIONS).parquet(
            str(unbucketed_path)
        )
        written = _Folder(unbucketed_path.name, observation.get["rows"])

        # The row count is only known after the write. Rewrite a large folder into buckets.
        if self._needs_buckets(table, written.rows):
            rows = self._scan(table, [written]).drop("_version")
            written = self._write_buckets(table, rows, version, written.rows)
            unbucketed_path.remove()
        return written

    def _needs_buckets(self, table: Table, size: int) -> bool:
        return table.vertex is not None and size >= settings.task_rows(self.spark)

    def _write_buckets(
        self, table: Table, rows: DataFrame, version: int, size: int
    ) -> _Folder:
        num_tasks = size // settings.task_rows(self.spark)
        num_buckets = min(
            1 << (_BUCKETS_PER_TASK * num_tasks - 1).bit_length(), MAX_BUCKETS
        )
        bucket = _bucket_id(table, num_buckets)
        observation = Observation()
        folder = TempPath(self.root / table.name, f"{version:010d}")
        # Range partitioning splits a high-degree vertex's bucket across several tasks.
        partitioned_df = rows.repartitionByRange(
            num_tasks + 1, bucket, F.xxhash64(*rows.columns)
        )
        (
            _with_version(
                partitioned_df.observe(observation, F.count("*").alias("rows")), version
            )
            .withColumn("bucket", bucket)
            .sortWithinPartitions("bucket", *rows.columns)
            .write.options(**_WRITE_OPTIONS)
            .partitionBy("bucket")
            .parquet(str(folder))
        )
        written_names = set(folder.names())
        empty_buckets = [
            i for i in range(num_buckets) if f"bucket={i}" not in written_names
        ]
        return _Folder(folder.name, observation.get["rows"], num_buckets, empty_buckets)


@dataclass(frozen=True)
class View:
    """A filtered view of a stored table, for reads that are pruned to the keys of a batch."""

    store: Store
    table: Table
    where: Column | str

    def whole(self) -> DataFrame:
        return self.store.read_sifted(self.table).filter(self.where)

    def around(self, keys: JoinSide) -> DataFrame:
        """Return a superset of the rows for ``keys``; exact if the keys can be broadcast."""
        if keys.fits():
            return self.store.read(self.table, keys.frame).filter(self.where)
        if keys.bytes is None:
            return self.whole()
        return self.store.read_sifted(self.table, keys).filter(self.where)

    def matching(self, keys: JoinSide) -> DataFrame:
        """Return exactly the rows for ``keys``. Each key must identify at most one row."""
        return self.around(keys) if keys.fits() else matching(self.around(keys), keys)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col(DELETED)).drop(DELETED)


def _with_version(rows: DataFrame, version: int) -> DataFrame:
    return rows.withColumn("_version", F.lit(version).cast("long"))


def _bucket_id(table: Table, num_buckets: int) -> Column:
    return F.pmod(
        F.xxhash64(F.col(table.vertex).cast("long")), F.lit(num_buckets)
    ).cast("int")
