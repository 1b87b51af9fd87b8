"""Arrow and NumPy helpers for vectorized text processing inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from wedgework.session import with_option

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES = 4 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WorkerSingleton:
    """An object built lazily from broadcast arguments and cached per Python worker."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        cache = self._shared.value
        if "object" not in cache:
            cache["object"] = self._build(*cache["arguments"])
        return cache["object"]


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batches sent to Python so they fit within ``BATCH_BYTES``."""
    max_bytes = BATCH_BYTES * 9 // 10
    return with_option(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(max_bytes)
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding the last row, is below ``limit``."""
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def text_slices(
    texts: pa.Array, limit: int = BATCH_BYTES, overhead: int = 16
) -> Iterator[slice]:
    """Split texts into slices of about ``limit`` bytes, adding ``overhead`` bytes per row."""
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + overhead, limit
    )


def split_batches(
    batches: Batches, limit: int = BATCH_BYTES, overhead: int = 16
) -> Batches:
    """Split batches by the size of their ``text`` column to bound per-batch memory usage."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], limit, overhead):
            yield batch[row_slice]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def expand_list_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each flattened element's parent index and position in its list."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(sizes)[parent_indices],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_list_array(lists.flatten(), sizes_to_offsets(list_sizes(lists))[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, indexed by start position."""
    num_windows = max(0, len(hashes) - width + 1)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words split on ASCII whitespace; ``codes`` index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), list_sizes(word_lists)
        )

    def distinct_hashes(self) -> np.ndarray:
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def hashes(self) -> np.ndarray:
        return self.distinct_hashes()[self.codes]
