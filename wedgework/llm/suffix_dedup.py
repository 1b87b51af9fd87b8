"""Deduplication of long passages using a sparse, word-level suffix array.

Each window of ``min_words`` words selects an anchor (a minimizer): among its first positions, the
one whose prefix has the smallest hash. Identical windows select the same anchor, and adjacent
windows usually do, so about one suffix in sixteen is enough to find every duplicate. These suffixes
are partitioned by prefix and sorted. Matches are extended to the right by comparing adjacent
suffixes. Runs with a long enough common prefix are then extended to the left, word by word.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.llm.batches import (
    Batches,
    EncodedWords,
    split_batches,
    sizes_to_offsets,
    run_starts,
    limit_arrow_batch_size,
    expand_list_indices,
    window_hashes,
)
from wedgework.llm.rows import KEY, KEY_SCHEMA, Corpus, unpack_row
from wedgework.llm.text import (
    collect_spans,
    or_no_spans,
    span_length,
    remove_spans,
    split_words,
)
from wedgework.operators.skew import KeySizes, JoinSide, matching
from wedgework.sources.scratch import MaterializedTable, eager_shuffle_cleanup, save

_POSITION_KEY = [*KEY, "position"]
_SPAN_KINDS = ("repeated", "removed")

# Each anchor is bit-packed into one long. The windows that selected it start between ``nearest``
# and ``farthest`` words before its ``position``.
_ANCHOR_FIELDS = (
    "int(shiftright(anchor, 24)) AS position",
    "int(shiftright(anchor, 16) & 255) AS nearest",
    "int(shiftright(anchor, 8) & 255) AS farthest",
    "(anchor & 1) = 1 AS is_hot",
)


def dedup_passages(docs: DataFrame, *, min_words: int = 50) -> DataFrame:
    """Add ``repeated_spans``, ``removed_spans``, their word counts, and ``clean_text``.

    A word is repeated if it lies in a window of ``min_words`` words that also occurs elsewhere, in
    the same document or another. It is removed if such a window occurs earlier in ``(doc_id,
    position)`` order, so the first occurrence is kept. The result is exact. Words are split on
    ASCII whitespace, and spans use zero-based word offsets.

    Null, empty and short texts have no spans and are returned unchanged. Long texts are never
    truncated. Null and duplicate ids are handled as described in :class:`Corpus`. An empty input
    produces no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    corpus = Corpus.of(docs)
    with eager_shuffle_cleanup(docs.sparkSession), limit_arrow_batch_size(
        docs.sparkSession
    ):
        schema = f"{KEY_SCHEMA}, lead long, anchor long"
        anchors = save(
            corpus.texts.mapInArrow(partial(_find_anchors, min_words), schema)
        )
        shared_prefixes = KeySizes.of(
            anchors.frame.groupBy("lead").count().filter("count > 1")
        )
        is_hot = F.col("count") > settings.task_rows(docs.sparkSession) // (
            2 * min_words
        )
        candidates = anchors.replace(
            shared_prefixes.lookup(anchors.frame, shared_prefixes.frame, ["lead"])
            .groupBy(*KEY)
            .agg(F.collect_list(F.col("anchor") + is_hot.cast("long")).alias("anchors"))
        )
        matches = _sorted_suffixes(corpus, candidates, min_words).mapInArrow(
            partial(_extend_matches, min_words),
            f"{KEY_SCHEMA}, position int, farthest int, is_first boolean, "
            + ", ".join(
                f"{kind}_nearest int, {kind}_farthest int" for kind in _SPAN_KINDS
            ),
        )
        spans = candidates.replace(_spans(candidates.frame, matches, min_words))
    repeated, removed = map(or_no_spans, _SPAN_KINDS)
    return unpack_row(
        corpus.join(spans),
        n_repeated_words=span_length(repeated),
        n_removed_words=span_length(removed),
        repeated_spans=repeated,
        removed_spans=removed,
        clean_text=remove_spans(F.col("row.text"), removed),
    )


def _num_anchor_candidates(min_words: int) -> int:
    """Return the number of anchor positions per window, leaving room for a selective prefix."""
    return min(max(1, 2 * min_words // 3), 256)


def _find_anchors(min_words: int, batches: Batches) -> Batches:
    """Yield batches of anchors, each with its prefix hash in ``lead``."""
    num_candidates = _num_anchor_candidates(min_words)
    for batch in split_batches(batches):
        words = EncodedWords.of(batch["text"])
        prefix_hashes = window_hashes(words.hashes(), min_words - num_candidates + 1)
        # Pack the position into the low 32 bits so the minimum also gives its leftmost position.
        minima = prefix_hashes >> 32 << 32 | np.arange(
            len(prefix_hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, num_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step

        text_starts = sizes_to_offsets(words.counts)
        doc_indices, offsets = expand_list_indices(
            np.maximum(words.counts - min_words + 1, 0)
        )
        window_starts = text_starts[doc_indices] + offsets
        window_anchors = (minima[window_starts] & 0xFFFFFFFF).view(np.int64)
        first_windows = run_starts(window_anchors)
        doc_indices, anchors = doc_indices[first_windows], window_anchors[first_windows]
        farthest = anchors - window_starts[first_windows]
        nearest = farthest - np.diff(first_windows, append=len(window_anchors)) + 1
        columns = {
            "lead": prefix_hashes[anchors].view(np.int64),
            "anchor": (anchors - text_starts[doc_indices]) << 24
            | nearest << 16
            | farthest << 8,
        }
        yield pa.record_batch(
            {name: batch[name].take(doc_indices) for name in KEY} | columns
        )


def _explode_anchors(frame: DataFrame) -> DataFrame:
    """Explode ``anchors`` to one row per anchor and unpack its fields.

    A hot prefix, with too many suffixes for one task, is split into one row per window. Each is
    later bucketed by a hash of all its words, so identical windows still share a bucket and no
    match is lost.
    """
    return (
        frame.withColumn("anchor", F.explode("anchors"))
        .selectExpr(*frame.drop("anchors").columns, *_ANCHOR_FIELDS)
        .selectExpr(
            "*", "explode_outer(if(is_hot, sequence(nearest, farthest), NULL)) AS back"
        )
        .withColumns(
            {name: F.coalesce("back", name) for name in ("nearest", "farthest")}
        )
    )


def _sorted_suffixes(
    corpus: Corpus, candidates: MaterializedTable, min_words: int
) -> DataFrame:
    """Return the sorted distinct suffixes with their left context, truncated to their windows."""
    position = F.col("position")
    nearest = F.col("nearest")
    farthest = F.col("farthest")
    before = F.reverse(F.slice("words", position - farthest + 1, farthest))
    after = F.slice("words", position + 1, min_words - nearest)
    prefix_hash = F.xxhash64(
        F.slice(
            "words", position + 1, min_words - _num_anchor_candidates(min_words) + 1
        )
    )
    # Anchors grow with the text, so never broadcast them. Their ids may prefilter the documents.
    ids = JoinSide.at_most(candidates.frame.select(*KEY), candidates.rows)
    documents = matching(corpus.rows, ids) if ids.fits() else corpus.rows
    anchored = documents.join(candidates.frame.hint("merge"), KEY)
    return (
        _explode_anchors(
            anchored.select(*KEY, split_words(corpus.text).alias("words"), "anchors")
        )
        .withColumn("before", F.concat_ws(" ", before))
        # The trailing space keeps suffixes that start with the same words adjacent when sorted.
        .withColumn("suffix", F.concat_ws(" ", after, F.lit("")))
        .withColumn(
            "bucket", F.nvl2("back", F.xxhash64("before", "suffix"), prefix_hash)
        )
        .groupBy("bucket", "suffix", "before")
        .agg(
            F.min(F.struct(*_POSITION_KEY)).alias("first"), F.count("*").alias("copies")
        )
        .select("bucket", "suffix", "before", "copies", "first.*")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "suffix")
    )


def _extend_matches(min_words: int, batches: Batches) -> Batches:
    """For each suffix, find the range of left offsets where repeated and removed windows start."""
    num_candidates = _num_anchor_candidates(min_words)
    for batch in _rebatch_by_bucket(batches):
        right, right_sizes = _word_matrix(batch["suffix"], min_words + 1)
        left, left_sizes = _word_matrix(batch["before"], num_candidates)
        is_mismatch = (right[1:] != right[:-1]) | (right[1:] < 0)
        common_prefix_lengths = np.append(0, is_mismatch.argmax(axis=1))
        rank = np.argsort(
            np.lexsort([batch[name].to_numpy() for name in reversed(_POSITION_KEY)])
        )
        copies = batch["copies"].to_numpy()

        match_flags = {
            kind: np.zeros((len(batch), num_candidates), bool) for kind in _SPAN_KINDS
        }
        left_groups = np.zeros(len(batch), np.int64)
        for offset in range(num_candidates):
            right_groups = np.cumsum(common_prefix_lengths < min_words - offset)
            rows = np.flatnonzero(
                (left_sizes >= offset) & (right_sizes >= min_words - offset)
            )
            window_ids = _factorize_pairs(right_groups[rows], left_groups[rows])
            min_rank = np.full(len(rows), len(batch))
            np.minimum.at(min_rank, window_ids, rank[rows])
            match_flags["repeated"][rows, offset] = (
                np.bincount(window_ids, copies[rows])[window_ids] > 1
            )
            match_flags["removed"][rows, offset] = min_rank[window_ids] < rank[rows]
            left_groups = _factorize_pairs(left_groups, left[:, offset] + 1)

        columns = {name: batch[name] for name in _POSITION_KEY}
        columns |= {"farthest": left_sizes, "is_first": np.ones(len(batch), bool)}
        for kind, flags in match_flags.items():
            bounds = {
                "nearest": flags.argmax(1),
                "farthest": num_candidates - 1 - flags[:, ::-1].argmax(1),
            }
            for bound, offsets in bounds.items():
                columns[f"{kind}_{bound}"] = pa.array(
                    offsets, pa.int32(), mask=~flags.any(axis=1)
                )
        yield pa.record_batch(columns)


def _rebatch_by_bucket(batches: Batches) -> Batches:
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_bucket_start = run_starts(batch["bucket"].to_numpy())[-1]
        pending = [batch[last_bucket_start:]]
        if last_bucket_start:
            yield batch[:last_bucket_start]
    yield from pending


def _word_matrix(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of word codes, one row per text padded with -1, and the word counts."""
    words = EncodedWords.of(texts)
    matrix = np.full((len(texts), width), -1, np.int32)
    matrix[np.arange(width) < words.counts[:, None]] = words.codes
    return matrix, words.counts


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense id to each distinct pair of integers. Both must fit in 32 bits."""
    return np.unique(first << 32 | second, return_inverse=True)[1]


def _spans(candidates: DataFrame, matches: DataFrame, min_words: int) -> DataFrame:
    """Aggregate matches into repeated and removed spans per document.

    An anchor with no match row is a later duplicate of a suffix, so all its windows are removed.
    """
    spans = []
    for kind in _SPAN_KINDS:
        nearest, farthest = (
            F.when(F.col("is_first"), F.col(f"{kind}_{bound}")).otherwise(F.col(bound))
            for bound in ("nearest", "farthest")
        )
        position = F.col("position")
        spans.append(
            collect_spans(position - farthest, position - nearest + min_words).alias(
                kind
            )
        )
    return (
        _explode_anchors(candidates)
        .join(matches.hint("merge"), [*_POSITION_KEY, "farthest"], "left")
        .groupBy(*KEY)
        .agg(*spans)
        .filter(F.array_size("repeated") > 0)
    )
