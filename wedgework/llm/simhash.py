"""SimHash fingerprints of lines, split into blocks that serve as join keys.

Each fingerprint bit records which side of a random hyperplane a line's words fall on, computed as a
majority vote over the word hashes (Charikar, "Similarity Estimation Techniques from Rounding
Algorithms", 2002). By the pigeonhole principle, two fingerprints whose Hamming distance is less
than the number of blocks match on at least one block, so each block is a join key (Manku, Jain and
Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007).

If every word contributed to every bit, replacing a fifth of the words would flip a fifth of the
bits across the fingerprint, changing every block long enough to be a useful key. The hyperplanes
are therefore sparse (Li, Hastie and Church, "Very Sparse Random Projections", 2006), and all those
in a block use the same words. Each block samples a few of the line's words by hash, so an edit only
affects the blocks that sample the edited words.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from wedgework.llm.text import plain_words
from wedgework.session import with_option

# Approximate number of words sampled per block. Blocks with fewer words are not used as keys, as
# unrelated lines would collide too often. For short lines, the minimum is one word lower.
WORDS_PER_BLOCK = 4
_SHORT_LINE_WORDS = 20

# Words of up to this many bytes are common and carry little information. They are increasingly
# downsampled in lines with more than ten distinct words.
_COMMON_BYTES, _ALL_COUNT_UP_TO = 3, 10

# Each block samples from a hash ring segment holding about this many of the line's words, using a
# slightly larger number of slots. Summing fixed slots avoids an aggregation and its shuffle. All
# slots end up in one generated method, which would be too large for the JVM to compile at 16 slots.
_ELIGIBLE, _SEATS = 12, 14
_HASH_RING_SIZE = 1 << 62

# Even in a short line, each word must be left out of some blocks, or editing it would change all.
_MAX_COLLISION_PROBABILITY = 0.55

# A 64-bit sum packs 14 four-bit counters, with the sampled word count in the bits above them. Three
# such sums produce the 42 bits of a block.
_ONES, _TOP, _SUMS = 0x11111111111111, 56, 3


def num_blocks_for_recall(similarity: float, recall: float) -> int:
    """Estimate the number of blocks needed to reach ``recall`` for lines at the given similarity.

    Assumes the worst case, where every edit is a word substitution. A block is then a shared key if
    it samples none of the removed or inserted words and enough of the unchanged ones.
    """
    shared = WORDS_PER_BLOCK * similarity
    edited = 2 * WORDS_PER_BLOCK * (1 - similarity)
    p_too_few = sum(
        math.exp(-shared) * shared**n / math.factorial(n)
        for n in range(WORDS_PER_BLOCK)
    )
    return math.ceil(
        math.log1p(-recall) / math.log1p(-math.exp(-edited) * (1 - p_too_few))
    )


def block_buckets(
    lines: DataFrame, num_blocks: int, min_fuzzy_words: float = 0
) -> DataFrame:
    """Return ``(node, bucket)`` rows for the blocks of each ``(node, words)`` row in ``lines``.

    ``words`` is an array of words or a string to tokenise. Every line with at least one word also
    gets a whole-line bucket, which is the only bucket for lines shorter than ``min_fuzzy_words``.
    No shuffle is required.
    """
    # These sums cannot overflow, and about 70 overflow checks per block take a third of the work.
    # Expressions capture the ANSI mode when they are built, so the rest of the plan is unaffected.
    with with_option(lines.sparkSession, "spark.sql.ansi.enabled", "false"):
        return _compute_block_hashes(lines, num_blocks, min_fuzzy_words)


def _compute_block_hashes(
    lines: DataFrame, num_blocks: int, min_fuzzy_words: float = 0
) -> DataFrame:
    def build_vote_expr(slot: int) -> str:
        """Build SQL for a slot's word hash with a count bit set, or zero if it is not sampled."""
        is_in_segment = (
            f"code{slot} > 0 AND (code{slot} - origin) & {_HASH_RING_SIZE - 1} < arc"
        )
        is_sampled = f"{is_in_segment} AND hash(code{slot} ^ origin) < winning_lots"
        return (
            f"if({is_sampled}, xxhash64(code{slot}) | {1 << _TOP}, 0L) AS ballot{slot}"
        )

    def build_sum_expr(shift: int) -> str:
        lane_mask = _ONES if shift else _ONES | 1 << _TOP
        return " + ".join(
            f"(ballot{slot} >> {shift} & {lane_mask})" for slot in range(_SEATS)
        )

    # Adding the bias sets a counter's top bit only if the counter holds a majority.
    num_sampled = f"(sum0 >> {_TOP})"
    bias = f"(7 - ({num_sampled} >> 1)) * {_ONES}"
    sign_bits = (f"((sum{n} + {bias}) >> 3 & {_ONES}) << {n}" for n in range(_SUMS))
    key = f"({' | '.join(sign_bits)}) ^ origin"
    bucket = (
        f"CASE WHEN is_whole THEN whole WHEN {num_sampled} >= quorum THEN {key} END"
    )
    return (
        _explode_ring_segments(_encode_lines(lines, min_fuzzy_words), num_blocks)
        .selectExpr(
            "*",
            *(f"coalesce(get(ring, start + {n}), 0L) code{n}" for n in range(_SEATS)),
        )
        .selectExpr("*", *map(build_vote_expr, range(_SEATS)))
        .selectExpr("*", *(f"{build_sum_expr(n)} AS sum{n}" for n in range(_SUMS)))
        # The generator stops predicate pushdown from duplicating these expressions in the filter.
        .selectExpr("node", f"stack(1, {bucket}) AS bucket")
        .filter("bucket IS NOT NULL")
    )


def _encode_lines(lines: DataFrame, min_fuzzy_words: float) -> DataFrame:
    """Add each line's sorted ``codes`` (word positions on the hash ring) and sampling parameters."""
    if not isinstance(lines.schema["words"].dataType, ArrayType):
        lines = lines.withColumn("words", plain_words(lines["words"]))
    # The low 16 bits of a code drive downsampling. Zeroing them ensures longer words are kept.
    code = (
        f"xxhash64(word) >>> 2 & if(octet_length(word) > {_COMMON_BYTES}, -65536L, -1L)"
    )
    is_retained = f"code & 65535 <= {65536 * _ALL_COUNT_UP_TO} div array_size(every)"
    sample_rate = f"least({_MAX_COLLISION_PROBABILITY}D, {WORDS_PER_BLOCK} / least(size, {_ELIGIBLE}))"
    min_sampled = f"least(size, {WORDS_PER_BLOCK} - int(size < {_SHORT_LINE_WORDS}))"
    return (
        lines.selectExpr("node", "words", "array_size(words) AS n_words")
        .selectExpr("*", f"array_distinct(transform(words, word -> {code})) AS every")
        .selectExpr("*", f"filter(every, code -> {is_retained}) AS kept")
        .selectExpr("*", "sort_array(if(array_size(kept) > 0, kept, every)) AS codes")
        # Non-nullable expressions keep the generated code for the slots small.
        .selectExpr("*", "greatest(array_size(codes), 1) AS size")
        .selectExpr(
            "*",
            "xxhash64(every, n_words) AS whole",
            f"if(size > {_SEATS}, concat(codes, slice(codes, 1, {_SEATS})), codes) AS ring",
            f"coalesce({_HASH_RING_SIZE} div size * least(size, {_ELIGIBLE}), 0L) AS arc",
            f"coalesce(int(({sample_rate} - 0.5D) * {1 << 32}), 0) AS winning_lots",
            f"if(n_words >= double('{min_fuzzy_words}'), {min_sampled}, NULL) AS quorum",
        )
    )


def _explode_ring_segments(encoded_lines: DataFrame, num_blocks: int) -> DataFrame:
    """Explode lines to one row per block, with its segment ``origin`` and slot offset ``start``.

    Origins are evenly spaced around the hash ring. The slots start at the first word after the
    origin, unless all the line's words fit in the slots. Each line also gets one extra row flagged
    ``is_whole``.
    """
    step = _HASH_RING_SIZE // num_blocks + 1
    wrapped_block = f"codes[size - 1] div {step} - {num_blocks + 1}"
    return (
        # With a non-outer explode, Spark would recompute the codes just to check they are non-empty.
        encoded_lines.selectExpr("*", "posexplode_outer(codes) AS (place, code)")
        .selectExpr(
            "*",
            f"if(place = 0, {wrapped_block}, codes[place - 1] div {step}) + 1 AS first",
        )
        .selectExpr("*", f"code div {step} AS last")
        .selectExpr(
            "*", "explode(if(first <= last, sequence(first, last), NULL)) AS block"
        )
        .selectExpr("*", f"coalesce(pmod(block, {num_blocks}) * {step}, 0L) AS origin")
        .selectExpr("*", "place = 0 AND block = first AS is_whole")
        .selectExpr("*", f"if(size > {_SEATS}, coalesce(place, 0), 0) AS start")
    )
