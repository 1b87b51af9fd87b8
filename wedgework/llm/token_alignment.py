"""Token alignment between two tokenizers, for cross-tokenizer distillation.

Each text is first tokenised in full by both tokenizers. A byte offset where both start a
space-marked token is a shared token boundary. These *anchors* split the two id sequences into
windows that can be aligned independently. A window is roughly one word, and words repeat, so each
window's alignment is computed once and cached, keyed by its two id sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wedgework.llm.batches import (
    concat_lists,
    list_sizes,
    to_list_array,
    sizes_to_offsets,
    text_slices,
)
from wedgework.llm.byte_tokens import ByteTokenizer, load_byte_tokenizer
from wedgework.llm.rows import pack_row, unpack_row
from wedgework.operators.skew import JoinSide, balanced_join, lookup
from wedgework.sources.scratch import save, new_scratch_path

# Maximum number of windows cached per task, at about 150 bytes each.
REMEMBERED_WINDOWS = 100_000

# Limit the batch size because the output is about twelve times the size of the input text.
_BATCH_BYTES = 1 << 20

# Separates the two id sequences in a cache key. It encodes -1, which is never a valid token id.
_NO_ID = b"\xff" * 4

_RESULTS = {
    **dict.fromkeys(["a_ids", "b_ids", "a_group_sizes", "b_group_sizes"], "array<int>"),
    "links": "array<long>",
    "groups": "string",
}


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Tokenise the space-prefixed ``text`` with two tokenizers and add the ids and their alignment.

    Shared token boundaries split ``a_ids`` and ``b_ids`` into groups. ``a_group_sizes`` and
    ``b_group_sizes`` hold the token count of each group, and ``groups`` serialises the groups as in
    ``a1,a2|b1;a3|b2,b3``. The last tokens on each side of a group are linked, and ``links`` encodes
    each such pair as ``a << 32 | b``.

    Texts that are null, empty or fail to round-trip through either tokenizer get empty arrays and
    an empty ``groups`` string. Long texts are never truncated. Rows are processed independently, so
    null and duplicate ids have no effect, and an empty input produces no rows. No shuffle is
    required.
    """
    a, b = (load_byte_tokenizer(docs.sparkSession, path) for path in (a_path, b_path))

    @F.arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in _RESULTS.items()))
    def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(a.get(), b.get())
        for texts in batches:
            for row_slice in text_slices(texts, _BATCH_BYTES):
                yield aligner.align(texts[row_slice]).to_struct_array()

    rows = pack_row(
        docs, result=align_batches(F.try_validate_utf8(F.col("text").cast("string")))
    )
    return unpack_row(rows, **{name: F.col("result")[name] for name in _RESULTS})


def count_links(aligned: DataFrame) -> DataFrame:
    """Count each linked id pair across all rows, returning ``(link, a_id, b_id, count, is_best)``.

    ``is_best`` marks the most frequent pair for each ``b_id``, including ties. In a linked pair,
    one token is a suffix of the other, so the result size is bounded by the vocabularies alone.
    """
    return (
        aligned.select(F.explode("links").alias("link"))
        .groupBy("link")
        .count()
        .selectExpr(
            "link", "int(link >> 32) AS a_id", "int(link & 4294967295) AS b_id", "count"
        )
        .withColumn(
            "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
        )
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best``, a row's number of best links, and ``count_sum``, the sum of its link counts.

    Both are based on :func:`count_links` over the whole table and are 0 for rows without links. The
    input is materialised so that it is tokenised only once, so drop unneeded columns first.
    """
    spark = aligned.sparkSession
    numbered = pack_row(aligned, number=F.monotonically_increasing_id())
    # Links have low cardinality, so Parquet dictionary encoding stores each in about two bytes.
    numbered.write.parquet(folder := new_scratch_path(spark, "aligned"))
    rows = spark.read.schema(numbered.schema).parquet(folder)
    counts = save(count_links(rows.select("row.links")))
    links = rows.select("number", F.explode("row.links").alias("link"))
    scores = save(
        lookup(links, JoinSide.of(counts), ["link"])
        .groupBy("number")
        .agg(F.count_if("is_best").alias("n_best"), F.sum("count").alias("count_sum"))
    )
    return unpack_row(
        balanced_join(JoinSide(rows), JoinSide.of(scores), ["number"], "left"),
        **{name: F.coalesce(name, F.lit(0)) for name in ("n_best", "count_sum")},
    )


class Aligner:
    """Aligns batches of texts, caching the alignments of the first distinct windows it sees."""

    def __init__(self, a: ByteTokenizer, b: ByteTokenizer):
        self._tokenizers = a, b
        self._keys = pa.array([], pa.binary())
        self._alignments = self._align_windows([pa.array([], pa.list_(pa.int32()))] * 2)

    def align(self, texts: pa.Array) -> pa.RecordBatch:
        """Compute the :func:`align_tokens` result columns for a batch of texts."""
        tokens = self._verified_tokens(texts.cast(pa.string()).fill_null(""))
        anchors = self._shared_starts(tokens, only_marked=True)
        windows = [
            to_list_array(ids.values, offsets) for ids, offsets in zip(tokens, anchors)
        ]
        alignments = self._recalled(windows)
        # Every text is prefixed with a space, so it starts at an anchor.
        text_offsets = np.searchsorted(anchors[0], tokens[0].offsets.to_numpy())
        list_columns = [
            concat_lists(column, text_offsets) for column in alignments.columns[:-1]
        ]
        groups = pc.binary_join(to_list_array(alignments["groups"], text_offsets), ";")
        return pa.record_batch([*tokens, *list_columns, groups], list(_RESULTS))

    def _verified_tokens(self, texts: pa.Array) -> list[pa.ListArray]:
        tokens = [tokenizer.encode(texts) for tokenizer in self._tokenizers]
        expected = pc.binary_join_element_wise("", texts, " ").cast(pa.binary())
        is_valid = pc.not_equal(texts, "")
        for tokenizer, ids in zip(self._tokenizers, tokens):
            is_valid = pc.and_(is_valid, pc.equal(tokenizer.spell(ids), expected))
        valid_mask = is_valid.to_numpy(zero_copy_only=False)
        return [
            to_list_array(
                ids.filter(valid_mask).flatten(),
                sizes_to_offsets(list_sizes(ids) * valid_mask),
            )
            for ids in tokens
        ]

    def _shared_starts(
        self, tokens: list[pa.ListArray], only_marked: bool
    ) -> list[np.ndarray]:
        """Return each side's token indices at shared start offsets, followed by its end index."""
        starts = []
        for tokenizer, id_lists in zip(self._tokenizers, tokens):
            ids = id_lists.values.to_numpy()
            is_candidate = tokenizer.is_space_marked[ids] | (not only_marked)
            indices = np.flatnonzero(np.append(is_candidate, True))
            starts.append((indices, sizes_to_offsets(tokenizer.lengths[ids])[indices]))
        return [
            indices[np.isin(offsets, other_offsets, kind="table")]
            for (indices, offsets), (_, other_offsets) in zip(starts, starts[::-1])
        ]

    def _recalled(self, windows: list[pa.ListArray]) -> pa.RecordBatch:
        """Return the alignment of each window, computing it only on a cache miss."""
        window_keys = pc.binary_join_element_wise(*map(_as_bytes, windows), _NO_ID)
        keys = window_keys.dictionary_encode()
        codes = keys.indices.to_numpy()
        window_indices = np.empty(len(keys.dictionary), np.int64)
        window_indices[codes] = np.arange(len(codes))
        cache_indices = np.array(pc.index_in(keys.dictionary, self._keys).fill_null(-1))
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._keys) + np.arange(is_new.sum())

        new_alignments = self._align_windows(
            [side.take(window_indices[is_new]) for side in windows]
        )
        alignments = pa.concat_batches([self._alignments, new_alignments])
        # Frequent windows tend to appear early, so the cache keeps its first entries.
        all_keys = pa.concat_arrays([self._keys, keys.dictionary.filter(is_new)])
        self._keys, self._alignments = (
            all_keys[:REMEMBERED_WINDOWS],
            alignments[:REMEMBERED_WINDOWS],
        )
        return alignments.take(cache_indices[codes])

    def _align_windows(self, windows: list[pa.ListArray]) -> pa.RecordBatch:
        boundaries = self._shared_starts(windows, only_marked=False)
        offsets = np.searchsorted(boundaries[0], windows[0].offsets.to_numpy())
        sides = [(side.values, starts) for side, starts in zip(windows, boundaries)]
        a_last, b_last = (
            ids.to_numpy()[starts[1:] - 1].astype(np.int64) for ids, starts in sides
        )
        sizes = [np.diff(starts).astype(np.int32) for starts in boundaries]
        id_strings = (
            pc.binary_join(to_list_array(ids.cast(pa.string()), starts), ",")
            for ids, starts in sides
        )
        groups = pc.binary_join(
            to_list_array(pc.binary_join_element_wise(*id_strings, "|"), offsets), ";"
        )
        list_columns = [
            to_list_array(values, offsets) for values in (*sizes, a_last << 32 | b_last)
        ]
        return pa.record_batch([*list_columns, groups], list(_RESULTS)[2:])


def _as_bytes(ids: pa.ListArray) -> pa.BinaryArray:
    """View lists of 32-bit ids as byte strings, which Arrow can hash."""
    offsets = pa.py_buffer((ids.offsets.to_numpy() + ids.values.offset) * 4)
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, offsets, ids.values.buffers()[1]]
    )
