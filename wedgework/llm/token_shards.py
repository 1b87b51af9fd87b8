"""Sharded storage for a tokenised corpus, supporting reads, counts and search without an index.

Documents are concatenated in ``doc_id`` order into one token stream, which is split into shards at
document boundaries. A shard file contains the magic bytes ``WMX1``, a little-endian 32-bit section
count, the 64-bit section sizes, and the sections as Zstandard frames: document ids, document
lengths, and the bit planes of a wavelet matrix. The Parquet table ``manifest`` is written last and
records each shard's offset in the stream.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wedgework.llm import task_files
from wedgework.llm.batches import (
    Batches,
    WorkerSingleton,
    split_batches,
    list_sizes,
    to_list_array,
    sizes_to_offsets,
    run_starts,
    limit_arrow_batch_size,
)
from wedgework.llm.tokenizing import TextEncoder, read_tokenizer_definition
from wedgework.llm.wavelet_matrix import BitPlane, WaveletMatrix
from wedgework.operators.ranking import with_offset
from wedgework.sources.files import HadoopPath
from wedgework.sources.scratch import save

_MAGIC = b"WMX1"
_MANIFEST_SCHEMA = "name string, documents long, tokens long"
_SHARDS_PER_TASK = 4


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file. Null document ids sort last and are not serialised."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Shard:
        ids = batch["ids"]
        return cls(
            batch["doc_id"], list_sizes(ids), WaveletMatrix.of(ids.flatten().to_numpy())
        )

    def to_bytes(self) -> bytes:
        arrays = [
            self.doc_ids.drop_null().to_numpy().astype("<i8"),
            self.lengths.astype("<i8"),
        ]
        arrays += [plane.words for plane in self.tokens.planes]
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        frames = [compressor.compress(array.tobytes()) for array in arrays]
        header = struct.pack(
            f"<4sI{len(frames)}Q", _MAGIC, len(frames), *map(len, frames)
        )
        return b"".join([header, *frames])

    @classmethod
    def read(cls, path: str) -> Shard:
        with task_files.opened(path) as stream:
            magic, num_sections = struct.unpack("<4sI", stream.read(8))
            if magic != _MAGIC:
                raise ValueError(f"{path} is not a token shard")
            sizes = struct.unpack(f"<{num_sections}Q", stream.read(8 * num_sections))
            ids, lengths, *planes = (
                zstandard.decompress(stream.read(size)) for size in sizes
            )
        ids, lengths = np.frombuffer(ids, "<i8"), np.frombuffer(lengths, "<i8")
        doc_ids = pa.concat_arrays(
            [pa.array(ids), pa.nulls(len(lengths) - len(ids), pa.int64())]
        )
        planes = [
            BitPlane(np.frombuffer(plane, "<u8"), int(lengths.sum()))
            for plane in planes
        ]
        return cls(doc_ids, lengths, WaveletMatrix(planes))

    def describe(self, positions: np.ndarray, shard_start: int) -> dict:
        """Map shard-local positions to stream ``position``, ``doc_id`` and document ``offset``."""
        offsets = sizes_to_offsets(self.lengths)
        doc_indices = np.searchsorted(offsets, positions, side="right") - 1
        return {
            "position": shard_start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - offsets[doc_indices],
        }


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    shard_tokens: int = 1 << 23,
) -> TokenShards:
    """Tokenise each text without truncation, append ``end_id``, and write shards to a new folder.

    A shard holds fewer than ``shard_tokens`` tokens, excluding its last document. Null or empty
    text encodes to just ``end_id``. Every row is written: null document ids sort last, and
    duplicate ids are ordered by text hash. Empty input produces an empty manifest. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    output_path = HadoopPath(spark, folder)
    output_path.require_absent()
    folder = str(output_path)
    encoder = WorkerSingleton(
        spark, TextEncoder, read_tokenizer_definition(tokenizer_path)
    )

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            ids = encoder.get().encode(batch["text"])
            sizes = list_sizes(ids)
            ids_with_eos = np.insert(ids.flatten().to_numpy(), np.cumsum(sizes), end_id)
            yield batch.set_column(
                1, "ids", to_list_array(ids_with_eos, sizes_to_offsets(sizes + 1))
            )

    def write_partition(batches: Batches) -> Batches:
        for shard_index, shard in enumerate(
            _split_into_shards(encode_batches(batches), shard_tokens)
        ):
            name = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}.wmx"
            with task_files.created(folder, name) as stream:
                stream.write(shard.to_bytes())
            entry = {
                "name": name,
                "documents": len(shard.lengths),
                "tokens": len(shard.tokens),
            }
            yield pa.RecordBatch.from_pylist([entry])

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with limit_arrow_batch_size(spark):
        shard_stats = save(sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    manifest = with_offset(
        shard_stats.frame, shard_stats.rows, ["name"], "tokens", "start"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return TokenShards(spark, folder)


def _split_into_shards(batches: Batches, shard_tokens: int) -> Iterator[Shard]:
    """Group documents into shards by partition-local start offset divided by ``shard_tokens``."""

    def iter_shard_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        base_offset = 0
        for batch in batches:
            offsets = base_offset + sizes_to_offsets(list_sizes(batch["ids"]))
            shard_indices = offsets[:-1] // shard_tokens
            base_offset = offsets[-1]
            for start, stop in pairwise([*run_starts(shard_indices), len(batch)]):
                yield shard_indices[start], batch[start:stop]

    for _, group in groupby(iter_shard_slices(), itemgetter(0)):
        yield Shard.of(pa.concat_batches([batch_slice for _, batch_slice in group]))


class TokenShards:
    """Reader for a completed shard folder. Queries scan the files one shard at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(HadoopPath(spark, folder))
        reader = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long")
        self.manifest = reader.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, token_ids)``, where ``start`` is the stream offset."""
        return self.map_documents("token_ids array<int>", lambda token_ids: token_ids)

    def map_documents(
        self, column_ddl: str, transform: Callable[[pa.ListArray], pa.Array]
    ) -> DataFrame:
        """Like :meth:`documents`, but each task maps token ids to one ``"name type"`` column."""

        def decode_documents(shard: Shard, shard_start: int) -> Iterator[dict]:
            offsets = sizes_to_offsets(shard.lengths)
            yield {
                "doc_id": shard.doc_ids,
                "start": shard_start + offsets[:-1],
                "n_tokens": shard.lengths,
                column_ddl.split()[0]: transform(
                    to_list_array(shard.tokens.values().astype("<i4"), offsets)
                ),
            }

        return self._scan(
            decode_documents, f"doc_id long, start long, n_tokens long, {column_ddl}"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``(token_id, occurrences, documents)`` for each id, using only rank queries."""

        def count_tokens(shard: Shard, _: int) -> Iterator[dict]:
            for token_id in set(token_ids):
                counts = np.diff(
                    shard.tokens.rank(token_id, sizes_to_offsets(shard.lengths))
                )
                yield {
                    "token_id": [token_id],
                    "found": [counts.sum()],
                    "in": [(counts > 0).sum()],
                }

        shard_counts = self._scan(count_tokens, "token_id long, found long, `in` long")
        totals = F.sum("found").alias("occurrences"), F.sum("in").alias("documents")
        return shard_counts.groupBy("token_id").agg(*totals)

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``(position, doc_id, offset)`` per occurrence of a token, using select queries."""

        def find_occurrences(shard: Shard, shard_start: int) -> Iterator[dict]:
            yield shard.describe(shard.tokens.occurrences(token_id), shard_start)

        return self._scan(find_occurrences, "position long, doc_id long, offset long")

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return ``(position, doc_id, offset, token_id)`` for positions in ``[start, stop)``.

        Only shards that overlap the range are read.
        """

        def read_range(shard: Shard, shard_start: int) -> Iterator[dict]:
            positions = np.arange(
                max(start - shard_start, 0), min(stop - shard_start, len(shard.tokens))
            )
            yield shard.describe(positions, shard_start) | {
                "token_id": shard.tokens.access(positions)
            }

        schema = "position long, doc_id long, offset long, token_id long"
        return self._scan(
            read_range, schema, f"start < {stop:d} AND start + tokens > {start:d}"
        )

    def _scan(
        self,
        query_shard: Callable[[Shard, int], Iterator[dict]],
        schema: str,
        predicate: str = "true",
    ) -> DataFrame:
        folder = self.folder

        def scan_partition(batches: Batches) -> Batches:
            for batch in batches:
                for entry in batch.to_pylist():
                    shard = Shard.read(f"{folder}/{entry['name']}")
                    yield from map(pa.record_batch, query_shard(shard, entry["start"]))

        entries = self.manifest.filter(predicate)
        num_shards = entries.count()
        parallelism = entries.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(1, min(num_shards, parallelism), num_shards // _SHARDS_PER_TASK)
        return entries.repartitionByRange(num_tasks, "name").mapInArrow(
            scan_partition, schema
        )
