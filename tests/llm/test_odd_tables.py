"""Test each document operator with null or duplicate IDs, column name conflicts and empty input."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMNS, TextGenerator, frame
from wedgework.llm import bpe
from wedgework.llm.decontamination import find_contamination
from wedgework.llm.line_dedup import dedup_lines
from wedgework.llm.near_dedup import near_duplicates
from wedgework.llm.perplexity import filter_by_perplexity
from wedgework.llm.quality_rules import apply_rules, calibrate
from wedgework.llm.queries import TOKENIZER
from wedgework.llm.rows import Corpus
from wedgework.llm.suffix_dedup import dedup_passages
from wedgework.llm.tokenizing import tokenizer_file

TEXT = TextGenerator(1).text(60)
OTHER = TextGenerator(2).text(60)

# A duplicate row, the same ID with different text, the same text with a null ID, and null and empty text.
ROWS = [
    (1, TEXT, "en"),
    (1, TEXT, "en"),
    (1, OTHER, None),
    (None, TEXT, "en"),
    (2, None),
    (3, ""),
]


def judge_quality(docs):
    return apply_rules(
        docs, calibrate(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    )


def decontaminate(docs):
    items = docs.sparkSession.createDataFrame(
        [(0, TEXT, 0)], "item_id long, text string, size int"
    )
    return find_contamination(docs, items)


def encode(docs):
    return bpe.encode(docs, tokenizer_file(TOKENIZER))


def round_trip(docs):
    return bpe.round_trip(docs, tokenizer_file(TOKENIZER))


def judge_perplexity(docs):
    return filter_by_perplexity(docs, docs)


# Each case: operator, result column, its expected truthiness per distinct row, expected output rows.
CASES = [
    (judge_quality, "kept", [True, True, True, False, False], ROWS),
    (encode, "token_ids", [True, True, True, False, False], ROWS),
    (round_trip, "decoded_text", [True, True, True, False, False], ROWS),
    (decontaminate, "contaminated", [True, False, True, False, False], ROWS[1:]),
    (judge_perplexity, "kept", [True, True, True, False, False], ROWS[1:]),
    (dedup_lines, "removed_lines", [False, False, True, False, False], ROWS[1:]),
    (dedup_passages, "n_removed_words", [False, False, True, False, False], ROWS[1:]),
    (near_duplicates, "kept", [True, True, False, True, False], ROWS[1:]),
]
CASE_IDS = [case[0].__name__ for case in CASES]


@pytest.mark.parametrize(
    ("operator", "result", "flags", "returned"), CASES, ids=CASE_IDS
)
def test_handles_edge_case_rows_and_conflicting_columns(
    spark, operator, result, flags, returned
):
    conflicting = [
        F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, result.upper())
    ]
    rows = operator(frame(spark, ROWS).select("*", *conflicting)).toArrow().to_pylist()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter(
        r[:2] for r in returned
    )
    expected = {row[:2]: flag for row, flag in zip(ROWS[1:], flags)}
    for row in rows:
        assert bool(row[result]) == expected[row["doc_id"], row["text"]]
        assert {row[name] for name in CONFLICTING_COLUMNS} == {
            "mine"
        } and result.upper() not in row


@pytest.mark.parametrize(
    ("operator", "result"), [case[:2] for case in CASES], ids=CASE_IDS
)
def test_empty_input_returns_no_rows(spark, operator, result):
    assert operator(frame(spark, [])).select(result).collect() == []


@pytest.mark.parametrize("step", [1, -1])
def test_deduplication_selects_same_row_regardless_of_input_order(spark, step):
    rows = [
        (1, TEXT, "fr"),
        (1, TEXT, "de"),
        (1, TEXT, None),
        (2, None, "en"),
        (2, "", "en"),
    ]
    docs = frame(spark, rows[::step]).withColumn("tags", F.create_map("doc_id", "lang"))
    deduplicated = Corpus.of(docs).rows.select("row.doc_id", "row.text", "row.lang")
    assert sorted(deduplicated.collect()) == [(1, TEXT, "de"), (2, "", "en")]
