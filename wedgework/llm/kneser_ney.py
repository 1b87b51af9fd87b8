"""An interpolated modified Kneser-Ney trigram model with sharded counts.

The formulas follow Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). The vocabulary table can be any size. Only its most frequent words (the head) are
broadcast; the remaining words (the tail) are joined to the texts.

Trigrams are sharded by their middle word. Each word is assigned a shard range proportional to its
frequency, and the first word selects a shard within that range. A frequent word is therefore spread
across many shards, yet a single shard holds all the counts needed to score a trigram: those of its
two-word context, and a replica of the continuation counts of its middle word. Scoring is thus a
single join between the corpus's trigrams and the shards. Trigrams are shuffled in compressed
blocks, at four to five bytes per word, and each text's partial sums are shuffled back the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework import settings
from wedgework.functions.numbers import total
from wedgework.llm.batches import (
    GOLDEN_GAMMA,
    Batches,
    WorkerSingleton,
    EncodedWords,
    split_batches,
    mix64,
    sizes_to_offsets,
    run_starts,
    slices_by_size,
    expand_list_indices,
)
from wedgework.llm.routing import (
    BLOCKS,
    Router,
    group_by_target,
    pack,
    iter_rows,
    unpack,
)
from wedgework.llm.rows import KEY, KEY_SCHEMA
from wedgework.operators.skew import JoinSide, balanced_join, lookup
from wedgework.sources.scratch import MaterializedTable, save

# An n-gram array has one row of 64-bit word ids per position and one column per n-gram.
_START, _END, _RARE, _FIRST_WORD = range(4)

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Log-probabilities are summed as fixed-point integers, so the result is independent of order.
_FIXED_POINT_SCALE = 1e9

_MIN_COUNT = 2
_LOAD_SAMPLE_MODULUS = 32
_TRIGRAMS, _BIGRAMS, _REQUESTS = range(3)


@dataclass(frozen=True)
class _ShardLayout:
    """The sorted hashes of the head words and the start offset of each word's shard range.

    All tail words share the last range, and each maps to a single shard within it.
    """

    hashes: np.ndarray
    ids: np.ndarray
    stretches: np.ndarray
    shards: int

    def trigrams(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the trigram ending at each word and end-of-text token."""
        words = EncodedWords.of(batch["text"])
        hashes = words.distinct_hashes().view(np.int64)
        head_indices, in_head = _search_sorted(self.hashes, hashes)
        tail_ids = _lookup_tail(batch, "hash", hashes, "word", _RARE)
        offsets = sizes_to_offsets(words.counts + 3)
        ids = np.full(offsets[-1], _START)
        ids[offsets[1:] - 1] = _END
        text_indices, positions = expand_list_indices(words.counts)
        ids[offsets[text_indices] + 2 + positions] = np.where(
            in_head, self.ids[head_indices], tail_ids
        )[words.codes]
        is_event = ids[2:] != _START
        trigrams = np.stack(
            [ids[:-2][is_event], ids[1:-1][is_event], ids[2:][is_event]]
        )
        return np.arange(len(batch)).repeat(words.counts + 1), trigrams

    def shard_of(self, trigrams: np.ndarray) -> np.ndarray:
        return self.shard_at(trigrams[1], _hash_fractions(trigrams[:2]))

    def shard_at(self, words: np.ndarray, fraction: np.ndarray | float) -> np.ndarray:
        tail_index = len(self.stretches) - 2
        fraction = np.full(len(words), fraction)
        in_tail = words >= tail_index
        range_index = np.minimum(words, tail_index)
        fraction[in_tail] = _hash_fractions(words[in_tail][None])
        start = self.stretches[range_index]
        end = self.stretches[range_index + 1]
        return np.minimum(
            (start + fraction * (end - start)).astype(np.int32), self.shards - 1
        )


@dataclass(frozen=True)
class _UnigramModel:
    """Unigram probabilities based on continuation counts (distinct preceding words)."""

    head_follows: np.ndarray
    discounts: np.ndarray
    bigrams: int
    uniform_share: float

    def chances(self, words: np.ndarray, tail_counts: np.ndarray) -> np.ndarray:
        in_head = words < len(self.head_follows)
        counts = np.where(
            in_head, self.head_follows.take(words, mode="clip"), tail_counts
        )
        discounted_counts = counts - self.discounts[np.minimum(counts, 3)]
        return discounted_counts / self.bigrams + self.uniform_share


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model, valid only while the scratch tables created during training exist."""

    _layout: WorkerSingleton
    _shards: int
    _counts: DataFrame
    _unigrams: WorkerSingleton
    _discounts: dict[int, np.ndarray]
    _rare_words: int
    _tail: MaterializedTable

    @classmethod
    def train(
        cls, texts: DataFrame, broadcast_words: int = 1_000_000
    ) -> KneserNeyModel:
        """Train on every trigram in the ``text`` column, splitting words on ASCII whitespace.

        The vocabulary contains every word seen at least twice. All other words map to a single
        rare-word token and share its probability. ``broadcast_words`` limits the size of the head
        and does not affect scores.
        """
        spark = texts.sparkSession
        texts = texts.select("text")
        head, tail, rare_words = _build_vocabulary(texts, broadcast_words)
        head_counts = head["times"].to_numpy()
        by_frequency = np.argsort(-head_counts, kind="stable")
        ids = np.append(np.argsort(by_frequency) + _FIRST_WORD, _RARE)
        special_counts = [texts.count(), 0, rare_words]
        frequencies = np.concatenate(
            [special_counts, head_counts[by_frequency], [tail.metrics["tokens"]]]
        )
        num_shards = settings.estimate_num_partitions(spark, 3 * int(frequencies.sum()))
        range_offsets = sizes_to_offsets(frequencies) * (
            num_shards / max(1, frequencies.sum())
        )
        layout = WorkerSingleton(
            spark,
            _ShardLayout,
            _append_sentinel(head["hash"].to_numpy()),
            ids,
            range_offsets,
            num_shards,
        )

        texts = _with_tail_words(texts, layout, tail)
        trigram_router, bigram_router = (
            Router.to(spark, num_shards, num_columns) for num_columns in (4, 3)
        )
        trigram_blocks = texts.mapInArrow(
            partial(_count_trigrams, layout, trigram_router), BLOCKS
        )
        trigrams = _merge_shard_counts(trigram_blocks, trigram_router)
        continuation_blocks = trigrams.frame.mapInArrow(
            partial(_count_continuations, bigram_router), BLOCKS
        )
        bigrams = _merge_shard_counts(continuation_blocks, bigram_router)
        replicated_bigrams = bigrams.frame.mapInArrow(
            partial(_replicate_to_shards, layout, bigram_router), BLOCKS
        )
        counts = trigrams.frame.select(
            "target", "block", F.lit(_TRIGRAMS).alias("kind")
        ).union(
            bigram_router.relayed(replicated_bigrams).withColumn(
                "kind", F.lit(_BIGRAMS)
            )
        )
        discounts = {
            kind: _discounts(*(table.metrics[f"seen_{count}"] for count in range(1, 5)))
            for kind, table in ((_TRIGRAMS, trigrams), (_BIGRAMS, bigrams))
        }
        unigrams, tail = _unigrams(bigrams.frame, _FIRST_WORD + len(head), tail)
        return cls(
            layout, num_shards, counts, unigrams, discounts, max(1, rare_words), tail
        )

    def score(self, texts: DataFrame) -> DataFrame:
        """Return ``(id, variant, n_words, log_probability)`` per text, scoring its end token too."""
        texts = _with_tail_words(texts, self._layout, self._tail)
        partition_offsets = sizes_to_offsets(self._lanes(texts))
        request_router, response_router = (
            Router.to(texts.sparkSession, int(partition_offsets[-1]), n) for n in (6, 4)
        )
        replicate = partial(_replicate_to_partitions, partition_offsets)
        counts = self._counts.mapInArrow(replicate, f"{BLOCKS}, kind int")
        # Sort so that task retries send the same blocks to the same partitions.
        sorted_texts = texts.sortWithinPartitions(*KEY)
        request_blocks = sorted_texts.mapInArrow(
            partial(
                _build_score_requests, self._layout, partition_offsets, request_router
            ),
            BLOCKS,
        )
        requests = request_router.relayed(request_blocks).withColumn(
            "kind", F.lit(_REQUESTS)
        )
        score_partition = partial(
            _score_requests,
            self._unigrams,
            self._discounts,
            self._rare_words,
            response_router,
        )
        partitioned = request_router.dealt(counts.union(requests)).sortWithinPartitions(
            "kind"
        )
        responses = response_router.dealt(
            response_router.relayed(partitioned.mapInArrow(score_partition, BLOCKS))
        )
        schema = f"{KEY_SCHEMA}, n_words long, log_probability double"
        return responses.mapInArrow(partial(_aggregate_scores, response_router), schema)

    def _lanes(self, texts: DataFrame) -> np.ndarray:
        """Estimate the partitions needed per shard. Sampling only affects load balancing."""
        layout = self._layout

        def count_shard_requests(batches: Batches) -> Batches:
            for batch in split_batches(batches):
                shards = layout.get().shard_of(layout.get().trigrams(batch)[1])
                yield pa.record_batch(list(np.unique_counts(shards)), ["key", "count"])

        sample = texts.filter(
            F.pmod(F.xxhash64(*KEY), F.lit(_LOAD_SAMPLE_MODULUS)) == 0
        )
        request_counts = _sum_by_key(
            sample.mapInArrow(count_shard_requests, "key int, count long"), self._shards
        )
        return 1 + request_counts * _LOAD_SAMPLE_MODULUS // (
            4 * settings.task_rows(texts.sparkSession)
        )


def _build_vocabulary(
    texts: DataFrame, head_size: int
) -> tuple[pa.Table, MaterializedTable, int]:
    """Return the vocabulary's head, its tail and the number of rare words.

    The head holds ``(hash, times)`` sorted by hash. The tail stores its word ids in ``word``.
    """

    def count_words(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = EncodedWords.of(batch["text"])
            columns = [words.distinct_hashes().view(np.int64), np.bincount(words.codes)]
            yield pa.record_batch(columns, ["hash", "count"])

    by_hash = texts.mapInArrow(count_words, "hash long, count long").groupBy("hash")
    word_counts = save(by_hash.agg(F.sum("count").alias("times")))
    vocabulary = word_counts.frame.filter(F.col("times") >= _MIN_COUNT)
    # Safe to collect: distinct frequencies sum to at most the token count, so there are few.
    histogram = sorted(vocabulary.groupBy("times").count().collect(), reverse=True)
    cutoff = np.searchsorted(
        np.cumsum([row["count"] for row in histogram]), head_size, "right"
    )
    in_head = F.col("times") > (
        histogram[cutoff]["times"] if cutoff < len(histogram) else 0
    )
    head = vocabulary.filter(in_head).toArrow().sort_by("hash")
    ids = F.monotonically_increasing_id() + (_FIRST_WORD + len(head))
    tail = save(
        vocabulary.filter(~in_head).withColumn("word", ids), tokens=total("times")
    )
    return (
        head,
        replace(tail, frame=tail.frame.drop("times")),
        word_counts.rows - len(head) - tail.rows,
    )


def _with_tail_words(
    texts: DataFrame, layout: WorkerSingleton, tail: MaterializedTable
) -> DataFrame:
    """Add a ``tail`` column with the tail rows for each text's words, unless the tail is empty."""
    if not tail.rows:
        return texts

    def extract_non_head_words(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = EncodedWords.of(batch["text"])
            hashes = words.distinct_hashes().view(np.int64)
            not_in_head = ~_search_sorted(layout.get().hashes, hashes)[1][words.codes]
            digests = batch["digest"].to_numpy().repeat(words.counts)[not_in_head]
            pairs = _count_ngrams(np.stack([digests, hashes[words.codes[not_in_head]]]))
            yield pa.record_batch(list(pairs[:2]), ["digest", "hash"])

    # Digest collisions are harmless: colliding texts just get each other's tail rows as well.
    keyed_texts = texts.withColumn("digest", F.xxhash64("text"))
    non_head_words = save(
        keyed_texts.mapInArrow(extract_non_head_words, "digest long, hash long")
    )
    tail_by_digest = non_head_words.replace(
        lookup(non_head_words.frame, JoinSide.of(tail), ["hash"])
        .groupBy("digest")
        .agg(F.collect_set(F.struct(*tail.frame.columns)).alias("tail"))
    )
    return lookup(keyed_texts, JoinSide.of(tail_by_digest), ["digest"], "left").drop(
        "digest"
    )


def _lookup_tail(
    batch: pa.RecordBatch,
    key_field: str,
    keys: np.ndarray,
    value_field: str,
    default: int,
) -> np.ndarray:
    """Look up ``keys`` in the batch's ``tail`` column, returning ``default`` for missing keys."""
    if "tail" not in batch.schema.names:
        return np.broadcast_to(np.int64(default), len(keys))
    rows = batch["tail"].flatten()
    return _LookupTable(
        rows.field(key_field).to_numpy(), rows.field(value_field).to_numpy(), default
    ).get(keys)


def _count_trigrams(
    layout: WorkerSingleton, route: Router, batches: Batches
) -> Batches:
    for batch in split_batches(batches):
        trigram_counts = _count_ngrams(layout.get().trigrams(batch)[1])
        shards = layout.get().shard_of(trigram_counts[:3])
        yield route.send(TaskContext.get().partitionId(), shards, trigram_counts)


def _count_continuations(route: Router, batches: Batches) -> Batches:
    """Count the distinct words preceding each bigram, yielding partial counts per shard."""
    for row in iter_rows(batches):
        bigram_counts = _count_ngrams(unpack(row["block"], 4)[1:3])
        yield route.send(
            row["target"],
            _hash_ngrams(bigram_counts[:2]) % route.targets,
            bigram_counts,
        )


def _replicate_to_shards(
    layout: WorkerSingleton, route: Router, batches: Batches
) -> Batches:
    for row in iter_rows(batches):
        bigram_counts = unpack(row["block"], 3)
        first_shard, last_shard = (
            layout.get().shard_at(bigram_counts[0], fraction) for fraction in (0.0, 1.0)
        )
        num_replicas = last_shard - first_shard + 1
        for chunk in slices_by_size(num_replicas, route.entries_at_once):
            indices, offsets = expand_list_indices(num_replicas[chunk])
            yield route.send(
                row["target"],
                first_shard[chunk][indices] + offsets,
                bigram_counts[:, chunk][:, indices],
            )


def _merge_shard_counts(partial_counts: DataFrame, route: Router) -> MaterializedTable:
    """Merge counts into one block per shard, recording how many n-grams occur one to four times."""

    def merge_blocks(batches: Batches) -> Batches:
        for shard, rows in group_by_target(batches):
            *ngrams, counts = _merged(rows, route.columns - 1)
            counts_of_counts = [int((counts == count).sum()) for count in range(1, 5)]
            yield pa.record_batch(
                [
                    pa.array([shard], pa.int32()),
                    [pack(*ngrams, counts)],
                    [counts_of_counts],
                ],
                ["target", "block", "seen"],
            )

    blocks = route.dealt(route.relayed(partial_counts))
    metrics = {
        f"seen_{count}": total(F.col("seen")[count - 1]) for count in range(1, 5)
    }
    return save(
        blocks.mapInArrow(merge_blocks, f"{BLOCKS}, seen array<long>"), **metrics
    )


def _unigrams(
    bigrams: DataFrame, num_head_ids: int, tail: MaterializedTable
) -> tuple[WorkerSingleton, MaterializedTable]:
    """Return the :class:`_UnigramModel` and the tail with continuation counts in ``follows``."""

    def count_last_words(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            words = unpack(row["block"], 3)[1]
            yield pa.record_batch(list(np.unique_counts(words)), ["key", "count"])

    by_word = bigrams.mapInArrow(count_last_words, "key long, count long").groupBy(
        "key"
    )
    metrics = {
        f"seen_{count}": F.count_if(F.col("count") == count) for count in range(1, 5)
    }
    continuations = save(
        by_word.agg(F.sum("count").alias("count")), bigrams=total("count"), **metrics
    )
    counts_of_counts = [continuations.metrics[name] for name in metrics]
    num_bigrams = continuations.metrics["bigrams"]
    discounts = _discounts(*counts_of_counts)
    total_discount = discounts[1:] @ [
        *counts_of_counts[:2],
        continuations.rows - sum(counts_of_counts[:2]),
    ]
    uniform_share = (total_discount / num_bigrams if num_bigrams else 1) / (
        num_head_ids + tail.rows - 1
    )
    head_counts = _sum_by_key(
        continuations.frame.filter(F.col("key") < num_head_ids), num_head_ids
    )
    if tail.rows:
        counts = JoinSide(
            continuations.frame.toDF("word", "follows"), continuations.bytes
        )
        tail = save(balanced_join(JoinSide.of(tail), counts, ["word"]))
    unigrams = WorkerSingleton(
        bigrams.sparkSession,
        _UnigramModel,
        head_counts,
        discounts,
        max(1, num_bigrams),
        uniform_share,
    )
    return unigrams, tail


def _discounts(*counts_of_counts: int) -> np.ndarray:
    """Estimate discounts, indexed by count, from how many n-grams occur one to four times."""
    if all(counts_of_counts):
        scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        estimates = [
            n - (n + 1) * scale * counts_of_counts[n] / counts_of_counts[n - 1]
            for n in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array([0, *FALLBACK_DISCOUNTS])


class _NgramTable:
    """Discounted probabilities and context backoff weights for sorted n-grams of one order."""

    def __init__(self, ngram_counts: np.ndarray, discounts: np.ndarray):
        ngrams = ngram_counts[:-1]
        counts = ngram_counts[-1]
        contexts = _hash_ngrams(ngrams[:-1])
        starts = run_starts(contexts)
        ngram_discounts = discounts[np.minimum(counts, 3)]
        totals = np.add.reduceat(counts, starts)
        discounted_probs = (counts - ngram_discounts) / totals.repeat(
            np.diff(starts, append=len(counts))
        )
        self._order = len(ngrams)
        self._own = _LookupTable(_hash_ngrams(ngrams), discounted_probs, default=0)
        self._left_over = _LookupTable(
            contexts[starts], np.add.reduceat(ngram_discounts, starts) / totals, 1
        )

    def interpolate(
        self, trigrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        ngrams = trigrams[-self._order :]
        return (
            self._own.get(_hash_ngrams(ngrams))
            + self._left_over.get(_hash_ngrams(ngrams[:-1])) * lower_order_probs
        )


class _LookupTable:
    """A vectorised map from 64-bit keys to values, with a default for missing keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: int):
        order = np.argsort(keys)
        self._keys = _append_sentinel(keys[order])
        self._values = np.append(values[order], default)

    def get(self, keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        indices, is_found = _search_sorted(self._keys, keys[order])
        values = np.empty(len(keys), self._values.dtype)
        values[order] = self._values[np.where(is_found, indices, -1)]
        return values


def _replicate_to_partitions(first_lanes: np.ndarray, batches: Batches) -> Batches:
    schema = pa.schema({"target": pa.int32(), "block": pa.binary(), "kind": pa.int32()})
    for row in iter_rows(batches):
        for partition_id in range(*first_lanes[row["target"] : row["target"] + 2]):
            yield pa.RecordBatch.from_pylist([row | {"target": partition_id}], schema)


def _build_score_requests(
    layout: WorkerSingleton, first_lanes: np.ndarray, route: Router, batches: Batches
) -> Batches:
    for batch in split_batches(batches):
        text_indices, trigrams = layout.get().trigrams(batch)
        keys = [batch[name].to_numpy() for name in KEY]
        events = *trigrams, _lookup_tail(batch, "word", trigrams[2], "follows", 0)
        sender = int(_hash_ngrams(np.stack(keys)[:, :1])[0])
        partition_by_shard = (first_lanes[:-1] + sender % np.diff(first_lanes)).astype(
            np.int32
        )
        entries = [*events, *(key[text_indices] for key in keys)]
        yield route.send(
            sender, partition_by_shard[layout.get().shard_of(trigrams)], entries
        )


def _score_requests(
    unigrams: WorkerSingleton,
    discounts: dict[int, np.ndarray],
    rare_words: int,
    route: Router,
    batches: Batches,
) -> Batches:
    """Score a stream of requests of any length, keeping one shard's counts in memory."""

    def compute_partial_sums(partition_rows: Iterator[dict]) -> Iterator[np.ndarray]:
        ngram_tables = []
        for kind, rows in groupby(partition_rows, itemgetter("kind")):
            if kind != _REQUESTS:
                ngram_tables.insert(
                    0, _NgramTable(_merged(rows, 3 - kind), discounts[kind])
                )
                continue
            for row in rows:
                request = unpack(row["block"], 6)
                words, tail_counts, ids, variants = request[2:]
                probs = unigrams.get().chances(words, tail_counts)
                for table in ngram_tables:
                    probs = table.interpolate(request[:3], probs)
                probs[words == _RARE] /= rare_words
                scaled_log_probs = np.rint(np.log(probs) * _FIXED_POINT_SCALE).astype(
                    np.int64
                )
                yield _sum_by_text(
                    np.stack([ids, variants, np.ones_like(ids), scaled_log_probs])
                )

    for partition_id, partition_rows in group_by_target(batches):
        for sums in route.pooled(compute_partial_sums(partition_rows)):
            yield route.send(partition_id, _hash_ngrams(sums[:2]) % route.targets, sums)


def _aggregate_scores(route: Router, batches: Batches) -> Batches:
    sums = np.zeros((4, 0), np.int64)
    for partial_sums in route.pooled(
        unpack(row["block"], 4) for row in iter_rows(batches)
    ):
        combined = np.concatenate([sums, partial_sums], axis=1)
        sums = _sum_by_text(combined[:, np.lexsort(combined[:2])])
    *keys, event_counts, scaled_log_probs = sums
    scores = {
        "n_words": event_counts - 1,
        "log_probability": scaled_log_probs / _FIXED_POINT_SCALE,
    }
    yield pa.record_batch(dict(zip(KEY, keys)) | scores)


def _sum_by_text(columns: np.ndarray) -> np.ndarray:
    """Sum the value columns over consecutive entries with the same key (the first two columns)."""
    starts = np.union1d(run_starts(columns[0]), run_starts(columns[1]))
    return np.concatenate(
        [columns[:2, starts], np.add.reduceat(columns[2:], starts, axis=1)]
    )


def _sum_by_key(df: DataFrame, size: int) -> np.ndarray:
    """Sum ``(key, count)`` rows into an array indexed by key. Keys must be below ``size``."""
    sums = df.groupBy("key").agg(F.sum("count").alias("count")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[sums["key"].to_numpy()] = sums["count"].to_numpy()
    return totals


def _merged(rows: Iterator[dict], order: int) -> np.ndarray:
    """Merge ``(*ngram, count)`` blocks incrementally, so memory scales with distinct n-grams."""

    def merge_tables(tables: list[np.ndarray]) -> np.ndarray:
        ngram_counts = np.concatenate(tables, axis=1)
        tables.clear()
        return _count_ngrams(ngram_counts[:-1], ngram_counts[-1])

    buffer, pending_size = [], 0
    for row in rows:
        buffer.append(unpack(row["block"], order + 1))
        pending_size += buffer[-1].size
        if pending_size > 2 * buffer[0].size:
            buffer, pending_size = [merge_tables(buffer)], 0
    return merge_tables(buffer)


def _count_ngrams(ngrams: np.ndarray, counts: np.ndarray | int = 1) -> np.ndarray:
    """Return the sorted distinct n-grams, with their summed counts as an extra row."""
    keys = _sort_keys(ngrams)
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    table = np.empty((len(ngrams) + 1, len(starts)), np.int64)
    np.take(ngrams, order[starts], axis=1, out=table[:-1], mode="clip")
    table[-1] = np.add.reduceat(np.broadcast_to(counts, len(keys))[order], starts)
    return table


def _sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return an integer sort key per n-gram, replacing ids with ranks if it would overflow."""
    keys = ngrams[0]
    for words in ngrams[1:]:
        key_bound, radix = (
            int(row.view(np.uint64).max(initial=0)) + 1 for row in (keys, words)
        )
        if key_bound * radix >= 1 << 63:
            keys, words = (
                np.unique(row, return_inverse=True)[1] for row in (keys, words)
            )
            radix = len(words)
        keys = keys * radix + words
    return keys


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram."""
    digests = GOLDEN_GAMMA
    for words in ngrams:
        digests = mix64(digests + words.view(np.uint64))
    return digests.view(np.int64)


def _hash_fractions(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram to a float in ``[0, 1)``."""
    return (_hash_ngrams(ngrams).view(np.uint64) >> 32) * 2.0**-32


def _append_sentinel(sorted_keys: np.ndarray) -> np.ndarray:
    """Append the maximum int64 as a sentinel, so binary search always returns a valid index."""
    return np.append(sorted_keys, np.iinfo(np.int64).max)


def _search_sorted(
    keys_with_sentinel: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(keys_with_sentinel, keys)
    return indices, keys_with_sentinel[indices] == keys
