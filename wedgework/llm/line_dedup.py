"""Remove duplicate and near-duplicate lines from a corpus.

Exact duplicates are merged first. Each distinct line is then normalised to its lower-cased words
and fingerprinted with SimHash. Lines whose fingerprints agree in a pigeonhole block are verified by
word-level edit distance, and one occurrence is kept per connected component.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.rows import pooled
from wedgework.llm import simhash, word_edits
from wedgework.llm.linking import Similarity, find_representatives_from_buckets
from wedgework.llm.prefix_filter import rare_ngram_buckets
from wedgework.llm.rows import KEY, Corpus, unpack_row
from wedgework.llm.text import WORD_CHARS, let, plain_words, positions
from wedgework.operators.skew import KeySizes, JoinSide, lookup
from wedgework.sources.scratch import (
    MaterializedTable,
    eager_shuffle_cleanup,
    save,
    scratch_scope,
)

# Two independent hashes of the raw line.
_LINE_KEY = ["node", "check"]
_POSITION_KEY = [*KEY, "line"]


def dedup_lines(
    docs: DataFrame, *, similarity: float = 0.8, recall: float = 0.9
) -> DataFrame:
    """Deduplicate lines, adding ``n_lines``, ``removed_lines`` (zero-based) and ``clean_text``.

    Two lines are similar if ``1 - edit_distance / max_length``, measured in words, is at least
    ``similarity``. In each connected component of similar lines, only the occurrence with the
    smallest ``(doc_id, line)`` is kept. Every match is verified against the actual words.

    ``recall`` sizes the fingerprints: it approximates the probability of finding a pair exactly at
    the threshold, and more similar pairs are missed far less often. Fingerprints count each word
    once, so they are less effective on lines that repeat a few words many times. Lines with
    identical words are always found. A recall of 1 replaces SimHash with an exact search that
    shuffles several times as much data.

    Lines without letters or digits are always kept, so a null or empty text is returned unchanged,
    with no lines. Texts and lines of any length are compared in full, except that lines of over
    983,000 words must match chunk by chunk. Null and duplicate ids are handled as described in
    :class:`Corpus`, and empty input produces no rows.
    """
    if not (0 < similarity <= 1 and 0 < recall <= 1):
        raise ValueError("similarity and recall must be above 0 and at most 1")
    corpus, spark = Corpus.of(docs), docs.sparkSession
    with scratch_scope(spark) as keep, eager_shuffle_cleanup(spark):
        removals = keep(_find_lines_to_remove(corpus, similarity, recall))

    def join_remaining_lines(all_lines: Column) -> Column:
        indices = F.array_except(positions(F.array_size(all_lines)), "removed")
        return F.array_join(F.transform(indices, lambda index: all_lines[index]), "\n")

    all_lines = F.split(corpus.text, "\n")
    is_unchanged = F.col("removed").isNull()
    return unpack_row(
        corpus.join(removals),
        n_lines=F.when(corpus.text == "", 0)
        .otherwise(F.array_size(all_lines))
        .cast("long"),
        removed_lines=F.coalesce("removed", F.array().cast("array<int>")),
        clean_text=F.when(is_unchanged, F.col("row.text")).otherwise(
            let(all_lines, join_remaining_lines)
        ),
    )


def _find_lines_to_remove(
    corpus: Corpus, similarity: float, recall: float
) -> DataFrame:
    """Return ``(id, variant, removed)`` for each document with lines to remove."""
    raw_lines = (
        corpus.texts.select(
            *KEY, F.posexplode(F.split("text", "\n")).alias("line", "raw")
        )
        .filter(F.col("raw").rlike(f"[{WORD_CHARS}]"))
        .withColumns(
            {
                name: F.xxhash64(F.lit(seed), "raw")
                for seed, name in enumerate(_LINE_KEY)
            }
        )
    )
    occurrences = save(raw_lines.drop("raw")).frame
    position = F.struct(*_POSITION_KEY)
    duplicate_counts = KeySizes.of(
        occurrences.groupBy("node").count().filter("count > 1")
    )
    earliest = F.min(
        F.struct(position.alias("first"), F.col("check").alias("first_check"))
    )
    exact_duplicates = duplicate_counts.lookup(
        occurrences, duplicate_counts.frame, ["node"], "semi"
    ).groupBy("node")
    exact_duplicates = save(
        exact_duplicates.agg(earliest.alias("earliest")).select("node", "earliest.*")
    ).frame

    def drop_exact_duplicates(lines: DataFrame) -> DataFrame:
        joined = duplicate_counts.lookup(lines, exact_duplicates, ["node"], "left")
        return joined.filter(F.coalesce(position == F.col("first"), F.lit(True)))

    build_buckets = partial(
        _assign_buckets, drop_exact_duplicates(raw_lines), similarity, recall
    )
    predicates = (
        partial(predicate, similarity)
        for predicate in (word_edits.may_match, word_edits.matches)
    )
    items = drop_exact_duplicates(occurrences).select("node", position.alias("first"))
    representatives = find_representatives_from_buckets(
        items,
        build_buckets,
        Similarity(partial(_fetch_candidate_features, corpus), *predicates),
    )
    canonical_positions = save(
        pooled(exact_duplicates, representatives.frame.toDF("node", "first"))
        .groupBy("node")
        .agg(F.min("first").alias("stays"), F.max("first_check").alias("first_check"))
    )
    return (
        lookup(occurrences, JoinSide.of(canonical_positions), ["node"])
        .filter(position != F.col("stays"))
        # If two different lines collide on the node hash, keep the later one too.
        .filter("first_check IS NULL OR first_check = check")
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list("line")).alias("removed"))
    )


def _assign_buckets(distinct: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Materialize ``(node, bucket)`` rows that put potentially similar lines in the same bucket."""
    min_editable_length = word_edits.min_editable_length(similarity)
    lines = distinct.select("node", _normalise_line("raw"))
    if recall == 1:
        lines = lines.withColumn(
            "is_editable", F.array_size("words") >= min_editable_length
        )
        return save(rare_ngram_buckets(lines, similarity)).frame
    num_blocks = simhash.num_blocks_for_recall(similarity, recall)
    return save(simhash.block_buckets(lines, num_blocks, min_editable_length)).frame


def _normalise_line(col_name: str) -> Column:
    return plain_words(F.lower(col_name)).alias("words")


def _fetch_candidate_features(
    corpus: Corpus, candidates: MaterializedTable
) -> DataFrame:
    """Build each candidate line's features from the words of its first occurrence."""
    candidates_by_doc = save(
        candidates.frame.groupBy(*(f"first.{name}" for name in KEY)).agg(
            F.collect_list(F.struct("node", "first.line")).alias("wanted")
        )
    )

    def attach_raw_lines(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda candidate: candidate.withField("raw", lines[candidate["line"]]),
        )

    lines = corpus.join(candidates_by_doc, "inner").select(
        F.inline(let(F.split(corpus.text, "\n"), attach_raw_lines))
    )
    return word_edits.build_line_features(lines.select("node", _normalise_line("raw")))
