"""Detect and remove benchmark text in training documents.

Hashes of the benchmark's word windows (n-grams) are broadcast as a compact fingerprint filter,
which holds eight million hashes at the default limit. Every document window is checked against the
filter. The few candidates are joined to the benchmark windows and verified by exact word match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.llm.rows import KEY, Corpus, unpack_row
from wedgework.llm.text import (
    ascii_lower,
    collect_spans,
    or_no_spans,
    positions,
    span_length,
    remove_spans,
    split_words,
)
from wedgework.operators.skew import JoinSide, balanced_join, lookup
from wedgework.sources.scratch import MaterializedTable, save, scratch_scope

# Body of a regex character class matching non-alphanumeric ASCII. Characters are listed one by one
# because Java checks those with a single table lookup, but tests ranges sequentially.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())

# Broadcast size of the filter, per bucket and per fingerprint.
_BUCKET_BYTES, _MARK_BYTES = 128, 2


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 13, percent: int = 5
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids``, ``contaminated`` and ``clean_text``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A window is
    ``window`` consecutive words of an item in ``benchmark (item_id, text)``, or all words of a
    shorter item. A word is a hit if it is part of a matching window, and a document is contaminated
    if at least ``percent`` percent of its words are hits. ``hit_spans`` uses zero-based word
    offsets, ``item_ids`` are sorted strings, and ``clean_text`` has the hits removed.

    Null or empty text in a document or item produces no hits. Items with a null id still match but
    are not listed, and duplicate item ids are listed once. Text is searched in full regardless of
    length. See :class:`Corpus` for how null and duplicate document ids are handled. An empty
    benchmark matches nothing, and empty ``docs`` returns no rows.
    """
    corpus = Corpus.of(docs)
    item_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("item_ids")))
    ).alias("ids")
    with scratch_scope(docs.sparkSession) as save_result:
        grouped_hits = _find_verified_hits(
            corpus.texts, _build_window_index(benchmark, window)
        ).groupBy(*KEY)
        spans_df = grouped_hits.agg(
            collect_spans("start", "stop").alias("spans"), item_ids
        )
        doc_hits = save_result(_compact_partitions(spans_df))
    n_words = F.array_size(split_words(corpus.text, SEPARATORS)).cast("long")
    word_counts_df = corpus.rows.withColumn("n_words", n_words)
    spans = or_no_spans("spans")
    n_hit = span_length(spans)
    return unpack_row(
        balanced_join(JoinSide(word_counts_df), JoinSide.of(doc_hits), KEY, "left"),
        n_words=F.col("n_words"),
        n_hit=n_hit,
        hit_spans=spans,
        item_ids=F.coalesce("ids", F.array().cast("array<string>")),
        contaminated=(n_hit > 0) & (100 * n_hit >= percent * F.col("n_words")),
        clean_text=remove_spans(F.col("row.text"), spans, SEPARATORS),
    )


def _compact_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a small table to one file per core, as shuffle partitions are sized for the corpus."""
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def _words(text: str) -> Column:
    return split_words(ascii_lower(F.col(text)), SEPARATORS).alias("words")


def _explode_windows(rows: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``window`` of ``size`` words, with its ``start`` offset."""
    num_windows = F.array_size("words") - F.col("size") + 1
    return rows.withColumn("start", F.explode(positions(num_windows))).withColumn(
        "window", _window_words()
    )


def _window_words() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("size"))


def _build_window_index(benchmark: DataFrame, window_size: int) -> MaterializedTable:
    """Index the distinct benchmark windows and their item ids by ``size`` and ``hash``."""
    items_df = (
        benchmark.select(F.col("item_id").cast("string"), _words("text"))
        .withColumn("size", F.least(F.array_size("words"), F.lit(window_size)))
        .filter("size > 0")
    )
    index_df = (
        _explode_windows(items_df)
        .groupBy("size", "window")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .groupBy("size", F.xxhash64("window").alias("hash"))
        .agg(
            F.collect_list(F.struct(_window_text().alias("words"), "item_ids")).alias(
                "entries"
            )
        )
    )
    return save(_compact_partitions(index_df), sizes=F.collect_set("size"))


def _window_text() -> Column:
    return F.array_join("window", " ")


@dataclass(frozen=True)
class _FingerprintFilter:
    """Approximate membership filter for 64-bit hashes, sized to broadcast within ``limit`` bytes.

    Each hash is stored in a bucket as a two-byte fingerprint (``mark``). The limit is split evenly
    between buckets and fingerprints. Even at capacity, the false positive rate is only 0.1%.
    """

    limit: int

    @property
    def capacity(self) -> int:
        return math.ceil(self.limit / 2 / _MARK_BYTES)

    def of(self, hashes_df: DataFrame) -> DataFrame:
        """Build a filter from ``(hash, size)`` rows, collecting ``marks`` and ``sizes`` per bucket."""
        aggregations = F.collect_set("mark").alias("marks"), F.collect_set(
            "size"
        ).alias("sizes")
        return self._placed(hashes_df).groupBy("bucket").agg(*aggregations)

    def probe(self, rows: DataFrame, filter_df: DataFrame) -> DataFrame:
        """Return rows whose ``window`` passes the filter, adding ``hash`` and the bucket's sizes."""
        bucketed_df = self._placed(
            rows.drop("sizes").withColumn("hash", F.xxhash64("window"))
        )
        matched_df = bucketed_df.join(F.broadcast(filter_df), "bucket").filter(
            "array_contains(marks, mark)"
        )
        return matched_df.drop("marks")

    def _placed(self, rows: DataFrame) -> DataFrame:
        bucket = F.pmod("hash", F.lit(math.ceil(self.limit / 2 / _BUCKET_BYTES)))
        return rows.withColumns(
            {"bucket": bucket, "mark": F.shiftright("hash", 48).cast("short")}
        )


def _suspects(
    texts: DataFrame, known: DataFrame, sizes: list[int], sets: _FingerprintFilter
) -> DataFrame:
    """Return ``(id, variant, start, stop, hash, spelled)`` for windows that may be in ``known``.

    Short benchmark items produce windows of different sizes. Each text position is first probed
    with the shortest window, then only with the sizes of known windows that may share that prefix.
    """
    min_size = min(sizes, default=1)
    windows_df = _explode_windows(
        texts.select(*KEY, _words("text"), F.lit(min_size).alias("size"))
    )
    if len(sizes) > 1:
        known_texts_df = known.select(
            "size", F.explode("entries.words").alias("spelled")
        )
        prefix_hash = F.xxhash64(F.slice(F.split("spelled", " "), 1, min_size))
        windows_df = (
            sets.probe(
                windows_df, sets.of(known_texts_df.withColumn("hash", prefix_hash))
            )
            .withColumn("size", F.explode("sizes"))
            .filter(F.col("start") + F.col("size") <= F.array_size("words"))
            .withColumn("window", _window_words())
        )
    stop = (F.col("start") + F.col("size")).alias("stop")
    candidates_df = sets.probe(windows_df, sets.of(known))
    return candidates_df.select(
        *KEY, "start", stop, "hash", _window_text().alias("spelled")
    )


def _find_verified_hits(texts: DataFrame, window_index: MaterializedTable) -> DataFrame:
    """Return exact matches as ``(id, variant, start, stop, item_ids)``.

    The hashes are sharded if they do not fit in a single broadcast.
    """
    hash_filter = _FingerprintFilter(
        settings.get_required_broadcast_threshold(texts.sparkSession)
    )
    num_shards = max(1, math.ceil(window_index.rows / hash_filter.capacity))
    shard_id = F.pmod(F.xxhash64("hash"), F.lit(num_shards))
    shards = (window_index.frame.filter(shard_id == i) for i in range(num_shards))
    candidate_dfs = [
        _suspects(texts, shard, window_index.metrics["sizes"], hash_filter)
        for shard in shards
    ]
    if not JoinSide.of(window_index).fits():
        # Materialize candidates one shard at a time, so counting hot keys needs no second scan.
        candidate_dfs = [save(df).frame for df in candidate_dfs]
    match = F.get(
        F.filter("entries", lambda entry: entry["words"] == F.col("spelled")), 0
    )
    return (
        lookup(
            reduce(DataFrame.union, candidate_dfs), JoinSide.of(window_index), ["hash"]
        )
        .select(*KEY, "start", "stop", match["item_ids"].alias("item_ids"))
        .filter(F.col("item_ids").isNotNull())
    )
