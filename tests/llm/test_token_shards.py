from __future__ import annotations

from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, collect_sorted, frame
from wedgework.llm.token_shards import TokenShards, write_token_shards
from wedgework.llm.tokenizing import tokenizer_file
from wedgework.llm.wavelet_matrix import WaveletMatrix

TOKENIZER_FILE = "word_bpe_49k.json"


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 300),
    st.sampled_from([1, 2, 5, 256, 257, 70_000]),
    st.integers(0, 99),
)
def test_wavelet_matrix_queries_match_source_sequence(length, alphabet_size, seed):
    values = np.random.default_rng(seed).integers(alphabet_size, size=length)
    matrix = WaveletMatrix.of(values)
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in [*values[:3].tolist(), 0, -1, alphabet_size, 1 << 20]:
        assert (
            matrix.occurrences(value).tolist()
            == np.flatnonzero(values == value).tolist()
        )
        ranks = matrix.rank(value, np.arange(length + 1))
        assert ranks.tolist() == [0, *np.cumsum(values == value)]


@pytest.fixture(scope="module")
def written(
    cluster, tmp_path_factory
) -> tuple[Path, TokenShards, list[tuple[int, list[int]]]]:
    """Write unsorted documents to small shards; return the path, shards and expected ids in order."""
    generator = TextGenerator()
    tokenizer_path = tokenizer_file(TOKENIZER_FILE)
    texts = [
        *EDGE_CASE_TEXTS,
        generator.text(30_000),
        *(generator.text(n) for n in range(150)),
    ]
    rows = list(zip(generator.random.sample(range(-(2**61), 2**61), len(texts)), texts))
    output_dir = tmp_path_factory.mktemp("shards") / "odd name 100%"
    write_token_shards(
        frame(cluster, rows),
        str(output_dir),
        tokenizer_path,
        end_id=1,
        shard_tokens=500,
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in sorted(rows)
    ]
    return output_dir, TokenShards(cluster, str(output_dir)), expected


def test_documents_round_trip_as_contiguous_token_stream(written):
    output_dir, shards, expected = written
    rows = collect_sorted(shards.documents(), "start")
    assert [(row["doc_id"], row["token_ids"]) for row in rows] == expected
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(len(ids) for _, ids in expected[:-1]),
    ]
    assert len(list(output_dir.glob("*.wmx"))) == shards.manifest.count() > 20


def test_token_counts_occurrences_and_range_reads_match_reference(written):
    _, shards, expected = written
    tokens = [
        (doc_id, offset, id_)
        for doc_id, ids in expected
        for offset, id_ in enumerate(ids)
    ]
    stream = [(position, *token) for position, token in enumerate(tokens)]
    query_ids = [1, stream[5000][-1], 99_999]
    assert sorted(shards.counts(query_ids).collect()) == [
        (
            id_,
            sum(ids.count(id_) for _, ids in expected),
            sum(id_ in ids for _, ids in expected),
        )
        for id_ in sorted(query_ids)
    ]
    occurrences = sorted(shards.occurrences(query_ids[1]).collect())
    assert occurrences == [entry[:3] for entry in stream if entry[3] == query_ids[1]]
    assert sorted(shards.tokens_between(700, 2900).collect()) == stream[700:2900]


def test_rejects_existing_output_directory(spark, written):
    with pytest.raises(FileExistsError):
        write_token_shards(
            frame(spark, []), str(written[0]), tokenizer_file(TOKENIZER_FILE), end_id=1
        )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            [(None, "a"), (7, "a"), (7, "a"), (3, None)],
            [(3, 0, 1), (7, 1, 2), (7, 3, 2), (None, 5, 2)],
        ),
    ],
)
def test_every_row_is_written(spark, tmp_path, rows, expected):
    docs = frame(spark, rows).selectExpr("*", "1 AS name", "2 AS start")
    shards = write_token_shards(
        docs, str(tmp_path / "out"), tokenizer_file(TOKENIZER_FILE), end_id=1
    )
    assert shards.documents().drop("token_ids").orderBy("start").collect() == expected
