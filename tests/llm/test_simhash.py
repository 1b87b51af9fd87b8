"""Tests for the block keys derived from SimHash line fingerprints."""

from __future__ import annotations

import random
import sys

import numpy as np
import regex
from pyspark.sql import functions as F

from wedgework.functions.hashing import MAX_SPAN_BYTES, hash_spans, murmur3_hash_ids
from wedgework.llm import simhash
from wedgework.llm.text import WORD_CHARS, plain_words


def test_block_keys_match_in_ansi_mode_and_session_setting_is_preserved(spark):
    rng = random.Random(2)
    sizes = [*range(1, 60), 500, 20_000]
    records = [
        (size, [f"w{rng.randrange(9999)}" for _ in range(size)], True) for size in sizes
    ]
    lines = spark.createDataFrame(
        records, "node long, words array<string>, is_editable boolean"
    )
    keys = sorted(simhash.block_buckets(lines, 28).collect())
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert len(keys) > 5 * len(sizes)
    assert keys == sorted(simhash._compute_block_hashes(lines, 28).collect())


def test_raw_and_tokenized_text_produce_same_keys(spark):
    # Synthetic data: words and separators with one to four UTF-8 bytes per character.
    texts = [
        "¡größe—naïve «café» 42!",
        "日本語、言葉。𝐚𝐛😀x_y\x00z",
        "é" * 40 + " a b c",
        "…",
        "",
    ]
    words = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text) for text in texts]
    raw_df = spark.createDataFrame(
        enumerate(texts), "node long, words string"
    ).coalesce(1)
    tokenized_df = spark.createDataFrame(
        enumerate(words), "node long, words array<string>"
    )
    keys = sorted(simhash.block_buckets(raw_df, 28).collect())
    assert {node for node, _ in keys} == {0, 1, 2}
    assert keys == sorted(simhash.block_buckets(tokenized_df, 28).collect())


def test_python_hashes_match_spark_xxhash64_and_murmur3(spark):
    data = random.Random(0).randbytes(2 * MAX_SPAN_BYTES)
    lengths = np.arange(MAX_SPAN_BYTES + 1)
    spans = spark.createDataFrame([(data[n : 2 * n],) for n in lengths], "span binary")
    hashes = hash_spans(data, lengths, lengths)
    expected = spans.selectExpr("xxhash64(span)", "hash(xxhash64(span))").collect()
    assert list(zip(hashes.tolist(), murmur3_hash_ids(hashes).tolist())) == expected


def test_word_splitting_classifies_all_characters_by_unicode_category(spark):
    # Synthetic data: each character inside a word, alone and doubled, plus very long runs.
    all_chars = [chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000]
    texts = [
        "".join(f"{c}a{c}b {c} {c}{c}" for c in all_chars[n::64]) for n in range(64)
    ]
    texts += [
        None,
        "",
        " ",
        *(run * 100_000 for run in ("a", "a ", "語", "語 ", "𝐚", "!")),
    ]
    expected_words = F.regexp_extract_all("text", F.lit(f"[{WORD_CHARS}]+"), 0)
    texts_df = spark.createDataFrame(zip(texts), "text string")
    assert (
        texts_df.filter(~plain_words(F.col("text")).eqNullSafe(expected_words)).count()
        == 0
    )
