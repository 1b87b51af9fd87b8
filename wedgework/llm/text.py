"""Column expressions for words and word spans. All run in roughly linear time in the text length."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.llm.rows import named

# Regex character class body matching ASCII whitespace.
SPACE = r"\s"

# Regex character class body matching the word characters of a normalised line.
WORD_CHARS = r"\p{L}\p{M}\p{N}"

# Word characters below U+00FF. Listing them individually lets Java match them with a lookup table.
_LATIN_WORD_CHARS = "".join(filter(str.isalnum, map(chr, range(255))))

SPANS = "array<struct<start: int, stop: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_columns_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns via a generator so predicate pushdown cannot duplicate them."""
    return frame.select("*", F.inline(F.array(F.struct(*named(columns)))))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str = SPACE) -> Column:
    """Split text into words on the ``separators`` character class. Null gives an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"[^{separators}]+"), 0
    )


def plain_words(text: Column) -> Column:
    """Extract words as maximal runs of letters, marks and digits.

    Each match consumes a whole run of Latin words and spaces, which skips the Unicode category
    check for most characters. The final split on a space needs no regular expression.
    """
    pattern = f"([{_LATIN_WORD_CHARS} ]*[{WORD_CHARS}]*)[^{WORD_CHARS}]*"
    return F.array_remove(F.split(F.regexp_replace(text, pattern, "$1 "), " "), "")


def positions(count: Column) -> Column:
    """Return the array ``0 .. count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def merge_spans(starts: Column, stops: Column) -> Column:
    """Merge overlapping or adjacent half-open spans, given their sorted starts and sorted stops.

    The result has a gap wherever the n-th stop is less than the (n+1)-th start.
    """

    def merge(bounds: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            return F.coalesce(
                F.get(bounds.starts, index + 1) > F.get(bounds.stops, index),
                F.lit(True),
            )

        return F.zip_with(
            F.filter(bounds.starts, lambda _, index: has_gap_after(index - 1)),
            F.filter(bounds.stops, lambda _, index: has_gap_after(index)),
            lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
        )

    return let(F.struct(starts.alias("starts"), stops.alias("stops")), merge)


def collect_spans(start: Column | str, stop: Column | str) -> Column:
    """Return an aggregate expression that collects and merges a document's spans."""
    return merge_spans(
        F.sort_array(F.collect_list(start)), F.sort_array(F.collect_list(stop))
    )


def or_no_spans(spans: Column | str) -> Column:
    return F.coalesce(spans, F.array().cast(SPANS))


def span_length(spans: Column) -> Column:
    return array_sum(F.transform(spans, lambda span: span["stop"] - span["start"]))


def remove_spans(text: Column, spans: Column, separators: str = SPACE) -> Column:
    """Remove the words in the merged ``spans`` from the text, along with their trailing separators."""

    def join_remaining(tokens: Column) -> Column:
        segments = F.zip_with(
            F.array_prepend(spans["stop"], 0),
            F.array_append(spans["start"], F.array_size(tokens)),
            lambda start, stop: F.array_join(
                F.slice(tokens, start + 1, stop - start), ""
            ),
        )
        return F.concat(
            F.regexp_extract(text, f"^[{separators}]*", 0), F.array_join(segments, "")
        )

    tokens = F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0)
    return F.when(F.array_size(spans) > 0, let(tokens, join_remaining)).otherwise(text)
