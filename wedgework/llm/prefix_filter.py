"""Prefix filtering: any two lines that meet an edit similarity threshold share a bucket.

An edit changes at most three trigrams of a line, so the threshold bounds how many can be missing
from a similar line. A line with more unshared trigrams than that has no match and is pruned. The
rest are keyed by their rarest trigrams, one more than the bound (Chaudhuri, Ganti and Kaushik, "A
Primitive Operator for Similarity Joins in Data Cleaning", 2006). This shuffles nearly one row per
word.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgework.functions.rows import pooled
from wedgework.operators.skew import KeySizes, JoinSide, balanced_join
from wedgework.sources.scratch import save

# There is one n-gram per word, so the shuffle is split into this many sequential passes.
_GRAM_PARTS = 4

_CODE_BITS = 21


def rare_ngram_buckets(lines: DataFrame, similarity: float) -> DataFrame:
    """Return ``(node, bucket)`` for each blocking key of ``lines (node, words, is_editable)``.

    Every line also gets a bucket for its full word sequence. Non-editable lines get only that one.
    """
    codes = F.transform(
        "words", lambda word: F.pmod(F.hash(word), F.lit(1 << _CODE_BITS))
    )
    encoded = lines.withColumns(
        {"n_words": F.array_size("words"), "codes": codes}
    ).drop("words")
    encoded = save(encoded).frame
    ngrams = _Ngrams(similarity)
    candidates = _find_candidates(encoded.filter("is_editable"), ngrams)
    return _prefix_buckets(candidates, ngrams).union(
        encoded.select("node", F.xxhash64("codes"))
    )


@dataclass(frozen=True)
class _Ngrams:
    """N-gram extraction and bounds for a similarity threshold. Lines are padded at both ends."""

    similarity: float

    @property
    def width(self) -> int:
        """The n-gram size: three words, or fewer if similar lines might otherwise share none."""
        return max(width for width in (1, 2, 3) if width * (1 - self.similarity) <= 1)

    @property
    def count(self) -> Column:
        return F.col("n_words") + (self.width - 1)

    @property
    def most_lost(self) -> Column:
        """The maximum number of a line's n-grams that can be missing from a similar line.

        A longer line is allowed more edits, but each extra word requires an insertion. Insertions
        change one fewer n-gram than other edits, so the bound still holds.
        """
        return F.floor(F.col("n_words") * (self.width * (1 - self.similarity)) + 1e-6)

    def of(self, lines: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Explode lines into one row per n-gram, packing its word codes into the integer ``gram``."""
        shifted_codes = (
            f"shiftleft(bigint(coalesce(get(codes, last - {i}), 0)), {_CODE_BITS * i})"
            for i in range(self.width)
        )
        exploded = lines.withColumn(
            "last", F.explode(F.sequence(F.lit(0), self.count - 1))
        )
        return exploded.selectExpr(
            *passthrough_cols, f"{' | '.join(shifted_codes)} AS gram"
        )


def _find_candidates(encoded: DataFrame, ngrams: _Ngrams) -> DataFrame:
    """Return ``(node, n_words, codes)`` for lines that share enough n-grams for a possible match."""
    postings = ngrams.of(encoded, "node")

    def count_unshared(part: int) -> DataFrame:
        node_ranges = (
            postings.filter(F.pmod(F.xxhash64("gram"), F.lit(_GRAM_PARTS)) == part)
            .groupBy("gram")
            .agg(F.min("node").alias("node"), F.max("node").alias("other"))
        )
        return save(node_ranges.filter("node = other").groupBy("node").count()).frame

    partial_counts = pooled(
        encoded.select("node", "n_words"), *map(count_unshared, range(_GRAM_PARTS))
    )
    candidate_nodes = save(
        partial_counts.groupBy("node")
        .agg(F.max("n_words").alias("n_words"), F.sum("count").alias("unshared"))
        .filter(F.coalesce("unshared", F.lit(0)) <= ngrams.most_lost)
        .select("node")
    )
    candidates = balanced_join(
        JoinSide(encoded), JoinSide.of(candidate_nodes), ["node"], "semi"
    )
    return save(candidates.select("node", "n_words", "codes")).frame


def _prefix_buckets(candidates: DataFrame, ngrams: _Ngrams) -> DataFrame:
    """Return ``(node, bucket)`` for each line's prefix: its ``most_lost + 1`` rarest n-grams.

    The n-gram ordering is global, so the rarest n-gram that two similar lines share is in both
    prefixes. N-grams with the same posting list share a bucket, and those that occur in only one
    line are dropped.
    """
    postings = ngrams.of(candidates, "node", "n_words")
    postings_hash = F.xxhash64(F.min("node"), F.max("node"), F.sum(F.hash("node")))
    shared_ngrams = KeySizes.of(
        postings.groupBy("gram")
        .agg(
            F.when(F.min("node") < F.max("node"), postings_hash).alias("bucket"),
            F.count("*").alias("times"),
        )
        .dropna()
    )
    key_sizes = KeySizes(
        replace(shared_ngrams.table, frame=shared_ngrams.frame.drop("bucket"))
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("times"), "bucket")
    return (
        balanced_join(
            JoinSide(postings, hot=[key_sizes.hot(["gram"])]),
            JoinSide.of(shared_ngrams.table),
            ["gram"],
        )
        .groupBy("node", "n_words", "times", "bucket")
        .count()
        .withColumn("rarer", ngrams.count - F.sum("count").over(frequency_window))
        .filter(F.col("rarer") <= ngrams.most_lost)
        .select("node", "bucket")
    )
