from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, collect_sorted, documents
from wedgework.llm import bpe, tokenizing
from wedgework.llm.tokenizing import (
    TextEncoder,
    read_tokenizer_definition,
    tokenizer_file,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    generator = TextGenerator()
    path = tokenizer_file(name)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 5001,
        "".join(generator.words(3000)),
        generator.text(50_000),
    ]
    texts.append("".join(map(chr, range(0x600))))
    reference = Tokenizer.from_file(path)
    rows = collect_sorted(bpe.decode(bpe.encode(documents(spark, texts), path), path))
    assert rows == collect_sorted(bpe.round_trip(documents(spark, texts), path))
    for row, text in zip(rows, texts, strict=True):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded_text"] == reference.decode(ids, skip_special_tokens=False)


def test_word_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    path = tokenizer_file(WORD_LEVEL)
    encoder = TextEncoder(read_tokenizer_definition(path))
    reference = Tokenizer.from_file(path)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text() | st.text("abÀß'.,! \n\u0301\u00a0Σ1s")))
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_matches_reference()


@settings(max_examples=200, deadline=None)
@given(st.randoms(), st.booleans(), st.lists(st.text("abc?", max_size=30)))
def test_merge_matches_reference_for_random_merge_tables(rng, shuffled, words):
    tokens, merges = list("abc"), {}
    for _ in range(rng.randrange(12)):
        pair = rng.choice(tokens), rng.choice(tokens)
        merges[pair] = None
        tokens.append("".join(pair))
    merges = rng.sample(list(merges), len(merges)) if shuffled else list(merges)
    vocabulary = {
        token: token_id for token_id, token in enumerate(dict.fromkeys(tokens))
    }
    reference = models.BPE(vocabulary, merges)
    table = bpe.MergeTable({"vocab": vocabulary, "merges": merges})
    expected = [[token.id for token in reference.tokenize(word)] for word in words]
    assert table.merge(pa.array(words, pa.string())).to_pylist() == expected


@settings(max_examples=100, deadline=None)
@given(st.randoms(use_true_random=True))
def test_simultaneous_merges_in_long_word_match_reference(rng):
    tokens, merges = list("abc"), []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens)
        if len(merged_token := "".join(pair)) <= 6 and merged_token not in tokens:
            tokens.append(merged_token)
            merges.append(pair)
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    word = "".join(
        rng.choice(tokens) * rng.choice([1, 1, 2, 3, 25]) for _ in range(200)
    )
    table = bpe.MergeTable({"vocab": vocabulary, "merges": merges})
    expected = [token.id for token in models.BPE(vocabulary, merges).tokenize(word)]
    assert table.merge(pa.array([word])).to_pylist() == [expected]


def test_decode_skips_null_and_invalid_token_ids(spark):
    rows = [(0, None), (1, []), (2, [0, None, -1, 10**6, 49407])]
    encoded = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    decoded = collect_sorted(bpe.decode(encoded, tokenizer_file(WORD_LEVEL)))
    assert [row["decoded_text"] for row in decoded] == ["", "", "! <|endoftext|>"]


def test_rejects_unsupported_models(spark, tmp_path):
    path = str(tmp_path / "tokenizer.json")
    Tokenizer(models.BPE({"a": 0, "?": 1}, [], unk_token="?")).save(path)
    with pytest.raises(ValueError, match="unk_token"):
        bpe.encode(documents(spark, ["a"]), path)
