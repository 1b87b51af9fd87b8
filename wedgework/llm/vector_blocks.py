"""Exact inner product search over integer vectors stored in Hilbert-ordered Parquet blocks.

The Hilbert curve preserves locality, so each block has a small bounding box. The block's zone map
stores that box, and interval arithmetic on it bounds the block's scores against an anchor. A search
returns the top-k rows within a score range, called a *window*. It reads only blocks whose bounds
overlap the window, and raises the window's lower bound as it finds better rows.

A block is a Parquet row group, and a shard is a file of blocks with its zone maps in a second file.
A task holds one page of windows and one block at a time, so stored vectors are never shuffled to
join with anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.functions.numbers import total
from wedgework.llm import task_files
from wedgework.llm.batches import (
    Batches,
    lists_to_matrix,
    matrix_to_lists,
    limit_arrow_batch_size,
    expand_list_indices,
)
from wedgework.llm.hilbert import hilbert_indices
from wedgework.sources.files import HadoopPath
from wedgework.sources.scratch import MaterializedTable, save, new_scratch_path

_CURVE_BITS = 8
_PAGE_WINDOWS = 4096

# Scoring this many pairs costs about as much as shuffling one row.
_PAIRS_PER_ROW = 1000

_ROWS = (
    "row_key long, id long, label long, vector array<int>, is_anchor boolean, shard int"
)
_FOUND = "window long, id long, score long, blocks_read long"
_LARGEST_ID = (1 << 63) - 1


@dataclass(frozen=True)
class VectorBlocks:
    """A fully written folder of vector blocks.

    ``rows`` exposes it as a DataFrame with the written columns, a unique ``row_key`` and the
    ``shard``.
    """

    rows: DataFrame
    _files: _FolderMetadata
    _shards: MaterializedTable

    @classmethod
    def write(
        cls,
        vectors: DataFrame,
        folder: str,
        *,
        block_rows: int = 256,
        shard_rows: int = 1 << 18,
    ) -> VectorBlocks:
        """Write ``(id, label, vector, is_anchor)`` rows to a new folder in Hilbert order.

        Ids and labels must be 64-bit integers and vector elements 32-bit integers, with no nulls.
        Shorter vectors are zero-padded. Raises ``ValueError`` if a score could overflow 64 bits.
        """
        spark = vectors.sparkSession
        output_path = HadoopPath(spark, folder)
        output_path.require_absent()
        count, num_dims, min_value, max_value = vectors.agg(
            F.count("*"),
            F.greatest(F.max(F.array_size("vector")), F.lit(1)),
            F.least(F.min(F.array_min("vector")), F.lit(0)),
            F.greatest(F.max(F.array_max("vector")), F.lit(0)),
        ).first()
        files = _FolderMetadata(
            str(output_path),
            _select_exact_dtype(num_dims * max(-min_value, max_value) ** 2),
        )

        @F.arrow_udf("binary")
        def compute_hilbert_index(padded_vectors: pa.Array) -> pa.Array:
            offsets = lists_to_matrix(padded_vectors).astype(np.int64) - min_value
            indices = hilbert_indices(
                (offsets << _CURVE_BITS) // (max_value - min_value + 1), _CURVE_BITS
            )
            return pa.array([index.tobytes() for index in indices], pa.binary())

        padding = F.array_repeat(F.lit(0), num_dims - F.array_size("vector"))
        num_shards = max(
            math.ceil(count / shard_rows),
            settings.estimate_num_partitions(spark, count),
        )
        sorted_vectors = (
            vectors.select(
                "id", "label", F.concat("vector", padding).alias("vector"), "is_anchor"
            )
            .withColumn("place", compute_hilbert_index("vector"))
            # Include the id so that duplicate vectors can span shards instead of skewing one.
            .repartitionByRange(num_shards, "place", "id")
            .sortWithinPartitions("place", "id", "label", "vector", "is_anchor")
            .drop("place")
        )
        shard_counts = sorted_vectors.mapInArrow(
            partial(files.write_shard, block_rows), "shard int, n long"
        )
        with limit_arrow_batch_size(spark):
            shard_stats = save(shard_counts, vectors=total("n"), last=F.max("shard"))
        if not count:
            return cls(spark.createDataFrame([], _ROWS), files, shard_stats)
        return cls(
            spark.read.schema(_ROWS).parquet(f"{output_path}/blocks"),
            files,
            shard_stats,
        )

    def search(
        self, windows: DataFrame, count: int, *, same_label: bool
    ) -> MaterializedTable:
        """Return the top ``count`` rows per window, by descending score and then ascending id.

        ``windows`` contains anchor rows from :attr:`rows`, each with a unique 64-bit ``window`` id
        and inclusive score bounds ``low`` and ``high``. Candidates must have the anchor's label if
        ``same_label`` is true, and a different label otherwise. The anchor itself is excluded.

        The result is ``(window, rank, id, score)``. Its ``blocks_read`` metric is the number of
        blocks that the zone maps could not prune, summed over all windows.
        """
        spark = windows.sparkSession
        metrics = self._shards.metrics
        # Search each anchor's own shard first: its best matches tend to be there, and the tighter
        # bound prunes most other blocks.
        sorted_windows = (
            windows.select(
                "window", "low", "high", "row_key", "label", "vector", "shard"
            )
            .withColumn("last_id", F.lit(_LARGEST_ID))
            .repartitionByRange("row_key")
            .sortWithinPartitions("row_key")
        )
        tighten_bounds = partial(_search_home_shards, self._files, count, same_label)
        pages_path = new_scratch_path(spark, "pages")
        writer = sorted_windows.mapInArrow(tighten_bounds, sorted_windows.schema).write
        writer.option("maxRecordsPerFile", _PAGE_WINDOWS).parquet(pages_path)

        pages = spark.read.schema(sorted_windows.schema).parquet(pages_path)
        cost_in_rows = pages.count() * metrics["vectors"] // _PAIRS_PER_ROW
        tiles = (
            pages.select(F.col("_metadata.file_path").alias("page"))
            .distinct()
            .withColumn(
                "shard", F.explode(F.sequence(F.lit(0), F.lit(metrics["last"] or 0)))
            )
            .repartitionByRange(
                settings.estimate_num_partitions(spark, cost_in_rows), "page", "shard"
            )
            .sortWithinPartitions("page", "shard")
        )
        search_partition = partial(_search_tiles, self._files, count, same_label)
        candidates = save(
            tiles.mapInArrow(search_partition, _FOUND), blocks_read=total("blocks_read")
        )
        rank = F.row_number().over(
            Window.partitionBy("window").orderBy(F.desc("score"), "id")
        )
        ranked = candidates.frame.dropna().select(
            "window", rank.alias("rank"), "id", "score"
        )
        return candidates.replace(
            ranked.filter(F.col("rank") <= count),
            blocks_read=F.lit(candidates.metrics["blocks_read"]),
        )


def _select_exact_dtype(max_score: int) -> type:
    """Return the fastest dtype that computes inner products up to ``max_score`` exactly."""
    for bits, dtype in ((24, np.float32), (53, np.float64), (63, np.int64)):
        if max_score < 1 << bits:
            return dtype
    raise ValueError(
        "the inner products of these vectors may exceed 64 bits; scale them down"
    )


@dataclass(frozen=True)
class _FolderMetadata:
    """The folder path and scoring dtype that tasks need to write and search shards."""

    folder: str
    number_type: type

    def write_shard(self, block_rows: int, batches: Batches) -> Batches:
        """Write a sorted partition as a shard, and yield its shard id and row count.

        An empty partition produces an empty zone map file.
        """
        shard = TaskContext.get().partitionId()
        zone_maps = []
        rows_written = 0
        with task_files.created(f"{self.folder}/blocks", _file_name(shard)) as stream:
            with pq.ParquetWriter(stream, _BLOCK_SCHEMA, compression="zstd") as writer:
                for block in _cut(batches, block_rows):
                    row_keys = (shard << 32) + rows_written + np.arange(len(block))
                    shard_ids = np.full(len(block), shard, np.int32)
                    writer.write(
                        pa.record_batch(
                            [row_keys, *block.columns, shard_ids], _BLOCK_SCHEMA
                        )
                    )
                    zone_maps.append(_zone_map(block))
                    rows_written += len(block)
        with task_files.created(f"{self.folder}/zones", _file_name(shard)) as stream:
            pq.write_table(pa.Table.from_batches(zone_maps, _ZONE_SCHEMA), stream)
        yield pa.record_batch(
            {"shard": pa.array([shard], pa.int32()), "n": [rows_written]}
        )

    def opened(self, kind: str, shard: int) -> pa.NativeFile:
        return task_files.open_seekable(f"{self.folder}/{kind}/{_file_name(shard)}")


_VECTOR = pa.list_(pa.int32())
_BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(["row_key", "id", "label"], pa.int64())
    | {"vector": _VECTOR, "is_anchor": pa.bool_(), "shard": pa.int32()}
)
_ZONE_SCHEMA = pa.schema(
    {
        "minima": _VECTOR,
        "maxima": _VECTOR,
        "labels": pa.list_(pa.int64()),
        "first_id": pa.int64(),
    }
)


def _file_name(shard: int) -> str:
    return f"{shard:08d}.parquet"


def _cut(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Rebatch the input into batches of ``size`` rows. The last batch may be smaller."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        aligned_end = len(rows) // size * size
        yield from (rows[start : start + size] for start in range(0, aligned_end, size))
        remainder = [rows[aligned_end:]]
    yield from filter(len, remainder)


def _zone_map(block: pa.RecordBatch) -> pa.RecordBatch:
    vectors = lists_to_matrix(block["vector"])
    stats = vectors.min(axis=0), vectors.max(axis=0), np.unique(block["label"])
    columns = [
        *(matrix_to_lists(values[None]) for values in stats),
        [np.min(block["id"])],
    ]
    return pa.record_batch(columns, _ZONE_SCHEMA)


def score_ranges(
    anchors: np.ndarray, minima: np.ndarray, maxima: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum possible inner product for each bounding box and anchor."""
    positive = np.maximum(anchors, 0).T
    negative = np.minimum(anchors, 0).T
    return minima @ positive + maxima @ negative, maxima @ positive + minima @ negative


class _TopKPage:
    """Tracks the running top-k rows for each window in a page.

    Once a window has ``count`` rows, ``low`` and ``last_id`` are the score and id of its
    lowest-ranked row.
    """

    def __init__(
        self,
        files: _FolderMetadata,
        count: int,
        same_label: bool,
        windows: pa.RecordBatch,
    ):
        self._files = files
        self._count = count
        self._same_label = same_label
        self._names, self._high = (
            windows[name].to_numpy() for name in ("window", "high")
        )
        self.low, self.last_id = (
            np.array(windows[name]) for name in ("low", "last_id")
        )
        self._keys, first_indices, self._anchor_of, _ = np.unique_all(
            windows["row_key"].to_numpy()
        )
        self._labels = windows["label"].to_numpy()[first_indices]
        self._vectors = lists_to_matrix(windows["vector"])[first_indices].astype(
            files.number_type
        )
        self._found = np.zeros((3, 0), np.int64)
        self._blocks_read = 0

    def search(self, shard: int) -> None:
        """Scan the shard's blocks that could improve a window's top-k, most promising first."""
        with self._files.opened("zones", shard) as file:
            zone_maps = _read_as_batch(file)
        if not len(zone_maps):
            return
        bounds = (
            lists_to_matrix(zone_maps[name]).astype(self._vectors.dtype)
            for name in ("minima", "maxima")
        )
        min_scores, max_scores = (
            scores.astype(np.int64) for scores in score_ranges(self._vectors, *bounds)
        )
        block_priorities = np.bincount(
            max_scores.argmax(axis=0), minlength=len(zone_maps)
        )
        with self._files.opened("blocks", shard) as file:
            blocks = pq.ParquetFile(file)
            for index in np.argsort(-block_priorities, kind="stable").tolist():
                active_windows = np.flatnonzero(
                    self._suits(zone_maps["labels"][index].values.to_numpy())[
                        self._anchor_of
                    ]
                    & (min_scores[index, self._anchor_of] <= self._high)
                    & self._clears(
                        max_scores[index, self._anchor_of],
                        zone_maps["first_id"][index].as_py(),
                    )
                )
                if len(active_windows):
                    self._score(
                        blocks.read_row_group(index, use_threads=False), active_windows
                    )

    def results(self) -> Batches:
        """Yield the top-k rows, then a metrics row with only ``blocks_read`` set."""
        windows, ids, scores = self._found
        column_names = ["window", "id", "score", "blocks_read"]
        nulls = pa.nulls(1, pa.int64())
        yield pa.record_batch(
            [self._names[windows], ids, scores, np.zeros_like(ids)], column_names
        )
        yield pa.record_batch([nulls, nulls, nulls, [self._blocks_read]], column_names)

    def _suits(self, labels: np.ndarray) -> np.ndarray:
        """Return, per anchor, whether any of a block's distinct labels passes the label filter."""
        has_anchor_label = np.isin(self._labels, labels)
        return has_anchor_label if self._same_label else len(labels) > has_anchor_label

    def _clears(
        self,
        scores: np.ndarray,
        ids: np.ndarray | int,
        windows: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        low = self.low[windows]
        return (scores > low) | (scores == low) & (ids <= self.last_id[windows])

    def _score(self, block: pa.Table, windows: np.ndarray) -> None:
        self._blocks_read += len(windows)
        row_keys, ids, labels = (
            block[name].to_numpy() for name in ("row_key", "id", "label")
        )
        vectors = lists_to_matrix(block["vector"].combine_chunks()).astype(
            self._vectors.dtype
        )
        anchors, anchor_indices = np.unique_inverse(self._anchor_of[windows])
        scores = (self._vectors[anchors] @ vectors.T).astype(np.int64)
        is_eligible = (self._labels[anchors, None] == labels) == self._same_label
        is_eligible &= self._keys[anchors, None] != row_keys

        meets_lower_bound = scores.max(axis=1)[anchor_indices] >= self.low[windows]
        windows = windows[meets_lower_bound, None]
        anchor_indices = anchor_indices[meets_lower_bound]
        scores = scores[anchor_indices]
        in_range = (scores <= self._high[windows]) & self._clears(scores, ids, windows)
        window_idx, row_idx = np.nonzero(in_range & is_eligible[anchor_indices])
        if len(row_idx):
            self._keep_best(
                np.stack(
                    [windows[window_idx, 0], ids[row_idx], scores[window_idx, row_idx]]
                )
            )

    def _keep_best(self, candidates: np.ndarray) -> None:
        is_affected = np.isin(self._found[0], candidates[0])
        merged = np.concatenate([self._found[:, is_affected], candidates], axis=1)
        merged = merged[:, np.lexsort((merged[1], -merged[2], merged[0]))]
        _, ranks = expand_list_indices(np.unique_counts(merged[0]).counts)
        full_windows, ids, scores = merged[:, ranks == self._count - 1]
        self.last_id[full_windows], self.low[full_windows] = ids, scores
        top_k_parts = self._found[:, ~is_affected], merged[:, ranks < self._count]
        self._found = np.concatenate(top_k_parts, axis=1)


def _read_as_batch(file: pa.NativeFile) -> pa.RecordBatch:
    table = pq.ParquetFile(file).read(use_threads=False)
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def _search_home_shards(
    files: _FolderMetadata, count: int, same_label: bool, batches: Batches
) -> Batches:
    for batch in _cut(batches, _PAGE_WINDOWS):
        shard_ids = batch["shard"].to_numpy()
        for shard in np.unique(shard_ids):
            windows = batch.filter(shard_ids == shard)
            page = _TopKPage(files, count, same_label, windows)
            page.search(shard)
            columns = dict(zip(windows.schema.names, windows.columns))
            yield pa.record_batch(columns | {"low": page.low, "last_id": page.last_id})


def _search_tiles(
    files: _FolderMetadata, count: int, same_label: bool, batches: Batches
) -> Batches:
    tiles = (tile for batch in batches for tile in batch.to_pylist())
    for page_path, page_tiles in groupby(tiles, itemgetter("page")):
        with task_files.open_seekable(unquote(page_path)) as file:
            page = _TopKPage(files, count, same_label, _read_as_batch(file))
        for tile in page_tiles:
            page.search(tile["shard"])
        yield from page.results()
