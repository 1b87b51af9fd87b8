"""Column expressions that check whether two lines are within a word-level edit distance.

Spark computes edit distance on strings, so each line is encoded with one character per word.
Sketches derive the character from the word's hash, so collisions can only underestimate the
distance. The exact check assigns word ids per pair of lines, which avoids collisions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.llm.text import with_columns_once, let, array_sum

# Code points U+10000 to U+FFFFF are all valid and have exactly five hexadecimal digits.
_FIRST_LETTER, LETTERS = 0x10000, 0xF0000

_PARITY_COLUMNS = [f"parity{n}" for n in range(4)]
_BIN_COUNT_COLUMNS = [f"tally{n}" for n in range(16)]
_UNTALLIED_WORDS, _PIECE_WORDS = 128, 512


def allowed_edits(max_length: Column, similarity: float) -> Column:
    return F.floor(max_length * (1 - similarity) + 1e-9).cast("int")


def min_editable_length(similarity: float) -> float:
    """Return the minimum word count at which a line can match a non-identical line."""
    return math.ceil((1 - 1e-9) / (1 - similarity)) - 1 if similarity < 1 else math.inf


def build_line_features(lines: DataFrame) -> DataFrame:
    """Build ``(node, sketch, content)`` from ``lines (node, words)``.

    A sketch holds the line's word count and hash-encoded string. The string is omitted for long
    lines, where comparing it is no cheaper than the exact check. Each word also flips one parity
    bit, which distinguishes ordinary prose. Long lines additionally get word counts per hash bin,
    which distinguish repetitive text.
    """

    def compute_parity(index: int) -> Column:
        condition_sql = f"code & {64 * (len(_PARITY_COLUMNS) - 1)} = {64 * index}"
        flip_sql = f"if({condition_sql}, bits ^ shiftleft(1L, code), bits)"
        return F.expr(f"aggregate(codes, 0L, (bits, code) -> {flip_sql})").alias(
            _PARITY_COLUMNS[index]
        )

    def count_in_bin(index: int) -> Column:
        return (n_words - F.array_size(F.array_remove("bins", index))).alias(
            _BIN_COUNT_COLUMNS[index]
        )

    n_words = F.array_size("codes")
    encoded_line = F.when(
        n_words <= _PIECE_WORDS, _encode_as_string(F.col("codes"), lambda code: code)
    )
    features = *map(compute_parity, range(len(_PARITY_COLUMNS))), *map(
        count_in_bin, range(len(_BIN_COUNT_COLUMNS))
    )
    sketch = F.struct(
        n_words.alias("n_words"), *features, encoded_line.alias("spelling")
    )
    content = F.array_join("words", " ").alias("content")
    hashed = with_columns_once(lines, codes=_hash_words(F.col("words")))
    bins = F.transform("codes", lambda code: code % len(_BIN_COUNT_COLUMNS))
    binned = hashed.withColumn("bins", F.when(n_words > _UNTALLIED_WORDS, bins))
    return binned.select("node", sketch.alias("sketch"), content)


def may_match(similarity: float, one: Column, other: Column) -> Column:
    """Prefilter a candidate pair by comparing its sketches.

    A single edit changes the length by at most one, flips at most two parity bits, and changes at
    most two bin counts by one each.
    """
    hamming_distance = sum(
        F.bit_count(one[name].bitwiseXOR(other[name])) for name in _PARITY_COLUMNS
    )
    bin_distance = sum(F.abs(one[name] - other[name]) for name in _BIN_COUNT_COLUMNS)
    max_edits = allowed_edits(F.greatest(one["n_words"], other["n_words"]), similarity)
    is_candidate = (F.abs(one["n_words"] - other["n_words"]) <= max_edits) & (
        hamming_distance <= 2 * max_edits
    )
    is_within_distance = F.coalesce(
        _is_within_edit_distance(one["spelling"], other["spelling"], max_edits),
        F.lit(True),
    )
    return F.when(~is_candidate | (bin_distance > 2 * max_edits), False).otherwise(
        is_within_distance
    )


def matches(similarity: float, one: Column, other: Column) -> Column:
    """Run the exact edit distance check on the contents of two lines that passed :func:`may_match`.

    If their words have no hash collisions, the sketch result is already exact. For long lines, two
    bounds usually avoid the quadratic comparison: the number of unmatched words is a lower bound on
    the distance, and the sum of the per-chunk distances is an upper bound.
    """

    def is_collision_free(words: Column) -> Column:
        return F.array_size(F.array_distinct(_hash_words(words))) == F.array_size(words)

    def verify_pair(pair: Column) -> Column:
        lines = pair[0], pair[1]
        max_length = F.greatest(*map(F.array_size, lines))
        max_edits = allowed_edits(max_length, similarity)

        def compute_chunk_distance(start: Column) -> Column:
            chunks = F.array(*(F.slice(line, start, _PIECE_WORDS) for line in lines))
            return let(
                chunks,
                lambda chunk_pair: F.levenshtein(
                    *_encode_line_pair(chunk_pair[0], chunk_pair[1])
                ),
            )

        unmatched_counts = (
            F.array_size(F.array_except(*line_pair))
            for line_pair in (lines, lines[::-1])
        )
        chunk_distances = F.transform(
            F.sequence(F.lit(1), max_length, F.lit(_PIECE_WORDS)),
            compute_chunk_distance,
        )
        is_long = max_length > _PIECE_WORDS
        return (
            F.when(~is_long & let(F.array_union(*lines), is_collision_free), True)
            .when(F.greatest(*unmatched_counts) > max_edits, False)
            .when(
                is_long & (max_length - _common_words_upper_bound(pair) > max_edits),
                False,
            )
            .when(is_long & (array_sum(chunk_distances) <= max_edits), True)
            .when(
                max_length < LETTERS,
                _is_within_edit_distance(*_encode_line_pair(*lines), max_edits),
            )
            .otherwise(False)
        )

    return let(F.array(F.split(one, " "), F.split(other, " ")), verify_pair)


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.pmod(F.hash(word), F.lit(LETTERS)))


def _common_words_upper_bound(pair: Column) -> Column:
    """Count the words two lines share, treating words in the same one of 256 hash bins as equal."""

    def count_overlap(binned: Column) -> Column:
        def count_bin_overlap(bin_id: Column) -> Column:
            lines = binned[0], binned[1]
            return F.least(
                *(F.size(bins) - F.size(F.array_remove(bins, bin_id)) for bins in lines)
            )

        return array_sum(
            F.transform(F.array_intersect(binned[0], binned[1]), count_bin_overlap)
        )

    return let(
        F.transform(pair, lambda line: F.transform(line, _word_bin)), count_overlap
    )


def _word_bin(word: Column) -> Column:
    return F.hash(word).bitwiseAND(255)


def _encode_line_pair(one: Column, other: Column) -> list[Column]:
    """Encode both lines using each word's first position in ``one``, or 0 if it is absent."""
    return [
        _encode_as_string(words, lambda word: F.array_position(one, word))
        for words in (one, other)
    ]


def _encode_as_string(items: Column, to_code: Callable[[Column], Column]) -> Column:
    hex_codes = F.transform(items, lambda item: F.hex(to_code(item) + _FIRST_LETTER))
    return F.decode(F.unhex(F.concat_ws("000", F.lit(""), hex_codes)), "UTF-32")


def _is_within_edit_distance(one: Column, other: Column, max_edits: Column) -> Column:
    return F.call_function("levenshtein", one, other, max_edits) >= 0
