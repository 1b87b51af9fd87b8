"""Multi-hop shuffle of small integer entries to target partitions, in compressed blocks.

Tables of entries are arrays of shape ``(columns, entries)``. If every batch sent a block to every
target, the block count would grow quadratically with the data, until each block held one entry.
Instead, a batch sends to a bounded number of target groups. Each target in a group receives from a
subset of the senders, merges their entries into large blocks, and relays them within the group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.llm.batches import Batches, run_starts, expand_list_indices

BLOCKS = "target int, block binary"

# Below this many entries per block, serialization overhead dominates.
_MIN_BLOCK_ENTRIES = 4000


@dataclass(frozen=True)
class Router:
    """Routes entries of ``columns`` integers to ``targets`` target partitions."""

    targets: int
    columns: int
    entries_at_once: int

    @classmethod
    def to(cls, spark: SparkSession, num_targets: int, num_columns: int) -> Router:
        return cls(num_targets, num_columns, settings.task_rows(spark) // 6)

    @property
    def spans(self) -> list[int]:
        """The number of targets that one block covers at each hop. The last is always 1."""
        fan_out = max(4, self.entries_at_once // _MIN_BLOCK_ENTRIES)
        spans = [1]
        while spans[0] * fan_out < self.targets:
            spans.insert(0, spans[0] * fan_out)
        return spans

    def send(
        self, sender_id: int, targets: np.ndarray, entries: Sequence
    ) -> pa.RecordBatch:
        """Build the blocks for the first hop. A retried task must pass the same ``sender_id``."""
        return self._blocks(self.spans[0], sender_id, targets, entries)

    def relayed(self, blocks: DataFrame) -> DataFrame:
        """Run the remaining hops, so that each block holds entries for a single target."""
        for span in self.spans[1:]:
            blocks = self.dealt(blocks).mapInArrow(partial(self._relay, span), BLOCKS)
        return blocks

    def dealt(self, blocks: DataFrame) -> DataFrame:
        """Repartition the blocks into one partition per target."""
        return blocks.repartitionById(self.targets, F.col("target"))

    def pooled(self, tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Concatenate small tables, flushing whenever the buffer reaches ``entries_at_once``."""
        buffer, num_entries = [], 0
        for table in tables:
            buffer.append(table)
            num_entries += table.shape[1]
            if num_entries >= self.entries_at_once:
                yield np.concatenate(buffer, axis=1)
                buffer, num_entries = [], 0
        if buffer:
            yield np.concatenate(buffer, axis=1)

    def _relay(self, span: int, batches: Batches) -> Batches:
        for relay_id, rows in group_by_target(batches):
            for table in self.pooled(
                unpack(row["block"], 1 + self.columns) for row in rows
            ):
                yield self._blocks(span, relay_id, table[0], table[1:])

    def _blocks(
        self, span: int, sender_id: int, targets: np.ndarray, entries: Sequence
    ) -> pa.RecordBatch:
        groups = (targets // span).astype(np.min_scalar_type(self.targets // span))
        order = np.argsort(groups, kind="stable")
        starts = run_starts(groups[order])
        columns = [targets, *entries] if span > 1 else entries
        blocks = [
            pack(*(column[indices] for column in columns))
            for indices in np.split(order, starts)[1:]
        ]
        base_targets = groups[order[starts]].astype(np.int64) * span
        next_hops = (
            base_targets + sender_id % np.minimum(span, self.targets - base_targets)
        ).astype(np.int32)
        return pa.record_batch(
            {"target": next_hops, "block": pa.array(blocks, pa.binary())}
        )


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Convert rows to dicts one at a time, since each holds a whole block."""
    for batch in batches:
        for index in range(len(batch)):
            yield batch.slice(index, 1).to_pylist()[0]


def group_by_target(batches: Batches) -> Iterator[tuple[int, Iterator[dict]]]:
    return groupby(iter_rows(batches), itemgetter("target"))


def pack(*columns: np.ndarray) -> bytes:
    """Compress 64-bit columns one byte plane at a time, since most planes have low entropy.

    The block header stores each column's width in bytes. Higher bytes are all zero and are omitted.
    """
    arrays = [np.ascontiguousarray(column, "<i8").view("<u8") for column in columns]
    widths = bytes(
        (int(array.max(initial=1)).bit_length() + 7) // 8 for array in arrays
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [widths]
    for array, width in zip(arrays, widths):
        for plane in array.view(np.uint8).reshape(-1, 8).T[:width]:
            parts.append(stream.compress(plane.tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unpack(block: bytes, num_columns: int) -> np.ndarray:
    widths = list(block[:num_columns])
    raw = zstandard.ZstdDecompressor().decompressobj().decompress(block[num_columns:])
    planes = np.frombuffer(raw, np.uint8).reshape(sum(widths), -1)
    table = np.zeros((num_columns, planes.shape[1], 8), np.uint8)
    for column, byte_index, plane in zip(
        *expand_list_indices(np.array(widths)), planes
    ):
        table[column, :, byte_index] = plane
    return table.view("<i8")[:, :, 0]
