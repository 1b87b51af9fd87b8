"""Near-duplicate document clustering.

Each document is represented as a multiset of word shingles, weighted by frequency. Its DartMinHash
signature is split into LSH bands, and documents that share a band are compared by exact weighted
Jaccard similarity. Exact duplicates are collapsed first, so they add no comparisons.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.llm import dart_minhash
from wedgework.llm.batches import (
    GOLDEN_GAMMA,
    Batches,
    EncodedWords,
    split_batches,
    to_list_array,
    mix64,
    sizes_to_offsets,
    matrix_to_lists,
    limit_arrow_batch_size,
    expand_list_indices,
    window_hashes,
)
from wedgework.llm.linking import Similarity, find_representatives
from wedgework.llm.rows import KEY, KEY_SCHEMA, Corpus, decode_id, unpack_row
from wedgework.operators.skew import JoinSide, balanced_join, lookup
from wedgework.sources.scratch import (
    MaterializedTable,
    eager_shuffle_cleanup,
    save,
    scratch_scope,
)

# Size of the parity bitmap in 64-bit words. Each shingle flips one bit.
_PARITY_WORDS = 32

# Allowed signature mismatches, in standard deviations above the mean for a pair at the threshold.
_MAX_STD_DEVIATIONS = 5

# Compute signatures for about 100 documents at a time, so the darts fit in the CPU cache.
_DART_BATCH_BYTES, _DART_ROW_BYTES = 1 << 19, 2048


def near_duplicates(
    docs: DataFrame,
    *,
    similarity: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 7,
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``class_id`` and ``kept``.

    ``class_id`` is the smallest ``doc_id`` in the cluster, and ``kept`` flags that document. A
    cluster is a connected component of pairs that meet the similarity threshold. Every edge is
    verified. With the defaults, banding misses 1 in 2,000 pairs at the threshold and 1 in 200,000
    at a similarity of 0.85. Words are split on ASCII whitespace and are not normalized.

    A text shorter than a shingle counts as one shingle, so all null, empty and blank texts form one
    cluster. Texts are never truncated. See :class:`Corpus` for how null and duplicate ids are
    handled. Empty input returns no rows.
    """
    corpus, spark = Corpus.of(docs), docs.sparkSession
    signature_fn = partial(_compute_signatures, shingle_words, bands, band_size)
    schema = f"{KEY_SCHEMA}, digest binary, bands array<long>, marks array<long>"
    with scratch_scope(spark) as save_result, eager_shuffle_cleanup(
        spark
    ), limit_arrow_batch_size(spark):
        hashed_texts = corpus.texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
        signatures = save(hashed_texts.mapInArrow(signature_fn, schema)).frame
        distinct_texts = save(
            signatures.groupBy("digest")
            .agg(
                F.min(F.struct(*KEY)).alias("first"),
                F.count("*").alias("copies"),
                *(F.any_value(name).alias(name) for name in ("bands", "marks")),
            )
            .withColumn("node", F.monotonically_increasing_id())
        ).frame
        representatives = find_representatives(
            distinct_texts,
            [F.col("bands")[band] for band in range(bands)],
            Similarity(
                partial(_fetch_candidate_features, corpus, shingle_words),
                partial(_may_match, similarity, bands * band_size),
                partial(_meets_similarity_threshold, similarity),
            ),
        )
        duplicate_digests = save(
            balanced_join(
                JoinSide(distinct_texts), JoinSide.of(representatives), ["node"], "left"
            )
            .filter("copies > 1 OR leader IS NOT NULL")
            .select("digest", F.coalesce("leader", "first").alias("leader"))
        )
        duplicates = save_result(
            lookup(
                signatures.select(*KEY, "digest"),
                JoinSide.of(duplicate_digests),
                ["digest"],
            )
            .filter(F.struct(*KEY) != F.col("leader"))
            .select(*KEY, F.col("leader.id").alias("leader"))
        )
    return unpack_row(
        corpus.join(duplicates),
        class_id=F.coalesce(decode_id(F.col("leader")), F.col("row.doc_id")),
        kept=F.col("leader").isNull(),
    )


def _count_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each distinct shingle in each text."""
    words = EncodedWords.of(texts)
    lengths = np.maximum(words.counts, width)
    offsets = sizes_to_offsets(lengths)
    padded = np.zeros(offsets[-1], np.uint64)
    text_indices, positions = expand_list_indices(words.counts)
    padded[offsets[text_indices] + positions] = words.hashes()
    text_indices, positions = expand_list_indices(lengths - width + 1)
    shingles = window_hashes(padded, width)[offsets[text_indices] + positions]
    text_shingle_keys = shingles + text_indices.view(np.uint64) * GOLDEN_GAMMA
    _, first_indices, counts = np.unique(
        text_shingle_keys, return_index=True, return_counts=True
    )
    weights = np.zeros(len(shingles), np.int64)
    weights[first_indices] = counts
    return text_indices[weights > 0], shingles[weights > 0], weights[weights > 0]


def _compute_signatures(
    width: int, bands: int, band_size: int, batches: Batches
) -> Batches:
    """Replace ``text`` with its LSH band keys and ``marks``, two bits per signature coordinate."""
    for batch in split_batches(batches, _DART_BATCH_BYTES, _DART_ROW_BYTES):
        signatures = dart_minhash.compute_signatures(
            *_count_shingles(batch["text"], width), bands * band_size
        )
        band_keys = signatures.reshape(len(signatures), bands, band_size).sum(axis=2)
        low_bits = np.pad(
            signatures & 3, [(0, 0), (0, -signatures.shape[1] % 32)]
        ).reshape(len(signatures), -1, 32)
        packed_bits = (low_bits << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2)
        with_bands = batch.drop_columns("text").append_column(
            "bands", _to_int64_lists(band_keys)
        )
        yield with_bands.append_column("marks", _to_int64_lists(packed_bits))


def _to_int64_lists(matrix: np.ndarray) -> pa.ListArray:
    return matrix_to_lists(matrix.view(np.int64))


def _fetch_candidate_features(
    corpus: Corpus, width: int, candidates: MaterializedTable
) -> DataFrame:
    """Fetch each candidate's text and compute its sketch and shingle set.

    Numbering the occurrences of each shingle converts the multiset to a plain set.
    """

    def build_shingle_sets(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            text_indices, shingles, counts = _count_shingles(batch["text"], width)
            indices, occurrences = expand_list_indices(counts)
            text_indices = text_indices[indices]
            elements = mix64(shingles[indices] + occurrences.view(np.uint64))
            parity = np.zeros((len(batch), _PARITY_WORDS), np.uint64)
            np.bitwise_xor.at(
                parity, (text_indices, elements % _PARITY_WORDS), 1 << (elements >> 58)
            )
            content = to_list_array(
                elements.view(np.int64), sizes_to_offsets(np.bincount(text_indices))
            )
            with_parity = batch.drop_columns("text").append_column(
                "parity", _to_int64_lists(parity)
            )
            yield with_parity.append_column("content", content)

    candidate_keys = save(candidates.frame.select("first.*", "node", "marks"))
    schema = "node long, marks array<long>, parity array<long>, content array<long>"
    sketch = F.struct(F.array_size("content").alias("size"), "marks", "parity")
    return (
        corpus.join(candidate_keys, "inner")
        .select("node", "marks", corpus.text.alias("text"))
        .mapInArrow(build_shingle_sets, schema)
        .select("node", sketch.alias("sketch"), "content")
    )


def _max_symmetric_difference(
    similarity: float, left_size: Column, right_size: Column
) -> Column:
    """Return the largest symmetric difference the threshold allows for sets of these sizes."""
    return (left_size + right_size) * ((1 - similarity) / (1 + similarity)) + 1e-9


def _may_match(
    similarity: float, coordinates: int, one: Column, other: Column
) -> Column:
    """Prefilter a candidate pair by comparing sketches.

    The size difference and the parity Hamming distance are lower bounds on the symmetric
    difference. The two-bit signatures in ``marks`` rule out dissimilar long texts.
    """

    def xor_field(field: str, num_words: int) -> list[Column]:
        return [one[field][i].bitwiseXOR(other[field][i]) for i in range(num_words)]

    def collapse_bit_pairs(bits: Column) -> Column:
        return bits.bitwiseOR(F.shiftright(bits, 1)).bitwiseAND(0x5555555555555555)

    mismatches = sum(
        F.bit_count(collapse_bit_pairs(bits))
        for bits in xor_field("marks", -(-coordinates // 32))
    )
    parity_distance = sum(map(F.bit_count, xor_field("parity", _PARITY_WORDS)))
    mismatch_prob = 0.75 * (1 - similarity)
    std_dev = (coordinates * mismatch_prob * (1 - mismatch_prob)) ** 0.5
    max_difference = _max_symmetric_difference(similarity, one["size"], other["size"])
    return (
        (F.abs(one["size"] - other["size"]) <= max_difference)
        & (mismatches <= coordinates * mismatch_prob + _MAX_STD_DEVIATIONS * std_dev)
        & (parity_distance <= max_difference)
    )


def _meets_similarity_threshold(
    similarity: float, one: Column, other: Column
) -> Column:
    sizes = F.array_size(one), F.array_size(other)
    symmetric_difference = (
        sizes[0] + sizes[1] - 2 * F.array_size(F.array_intersect(one, other))
    )
    return symmetric_difference <= _max_symmetric_difference(similarity, *sizes)
