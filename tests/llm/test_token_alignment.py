from __future__ import annotations

import hashlib
import json
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted,
    documents,
    frame,
)
from wedgework.llm import queries, token_alignment
from wedgework.llm.byte_tokens import load_byte_tokenizer
from wedgework.llm.token_alignment import (
    Aligner,
    align_tokens,
    count_links,
    score_links,
)
from wedgework.llm.tokenizing import tokenizer_file

TOKENIZER_PATHS = [tokenizer_file(name) for name in queries.ALIGNED_TOKENIZERS]

TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "a  b   c" + " " * 40 + "d  ",
    "def f():\n    return {\r\n\t'x': 1};\r\n",
    "<s> a</s><unk> <0x41>",
    "a lower block ▁ reads back as a space",
    "new letters \U00016d43\U000105c0's and private ",
    "x" * 5000,
    *(TextGenerator(seed).text(200) for seed in range(5)),
    "one",
]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_tokenizer = Tokenizer.from_file(TOKENIZER_PATHS[0])
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])


def brute_force_alignment(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Return aligned token groups, split at the byte offsets where both tokenizers end a token."""
    a_tokenizer, b_tokenizer = libraries()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(id_)
            else piece.replace("▁", " ").encode()
        )
        for id_, piece in zip(b_ids, map(b_tokenizer.id_to_piece, b_ids))
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    a_ends, b_ends = (
        {
            end: index
            for index, end in enumerate(accumulate(map(len, tokens), initial=0))
        }
        for tokens in (a_encoding.tokens, b_bytes)
    )
    a_ids = a_encoding.ids
    spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
    return [
        (a_ids[a_ends[start] : a_ends[end]], b_ids[b_ends[start] : b_ends[end]])
        for start, end in spans
    ]


def format_groups(groups: list[tuple[list[int], list[int]]]) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def test_alignments_match_brute_force_reference(spark):
    texts = [*TEXTS, TextGenerator().text(100_000)]
    for row, text in zip(
        collect_sorted(align_tokens(documents(spark, texts), *TOKENIZER_PATHS)),
        texts,
        strict=True,
    ):
        groups = brute_force_alignment(text)
        for side, name in enumerate("ab"):
            assert row[f"{name}_ids"] == [
                id_ for group in groups for id_ in group[side]
            ]
            assert row[f"{name}_group_sizes"] == [len(group[side]) for group in groups]
        assert row["links"] == [a[-1] << 32 | b[-1] for a, b in groups]
        assert row["groups"] == format_groups(groups)
        assert bool(groups) == bool(text and "▁" not in text)


def test_tokenizer_agreement_matches_corpus_wide_counts(either, tmp_path):
    documents(either, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    alignments = [brute_force_alignment(text) for text in TEXTS]
    counts = Counter((a[-1], b[-1]) for groups in alignments for a, b in groups)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    assert (
        len(max_counts)
        < sum(count == max_counts[b] for (_, b), count in counts.items())
        < len(counts)
    )

    rows = collect_sorted(queries.tokenizer_agreement(either, str(tmp_path)))
    for doc_id, (row, groups) in enumerate(zip(rows, alignments, strict=True)):
        links = [(a[-1], b[-1]) for a, b in groups]
        assert row == {
            "doc_id": doc_id,
            "n_a": sum(len(a) for a, _ in groups),
            "n_b": sum(len(b) for _, b in groups),
            "n_groups": len(groups),
            "n_links": len(links),
            "n_best": sum(counts[link] == max_counts[link[1]] for link in links),
            "count_sum": sum(counts[link] for link in links),
            "groups_sha256": (
                hashlib.sha256(format_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        }


@pytest.mark.parametrize(
    ("remembered", "worked_out"), [(100, [3, 1, 0]), (1, [3, 3, 3])]
)
def test_cached_windows_are_not_realigned(spark, monkeypatch, remembered, worked_out):
    monkeypatch.setattr(token_alignment, "REMEMBERED_WINDOWS", remembered)
    aligner = Aligner(
        *(load_byte_tokenizer(spark, path).get() for path in TOKENIZER_PATHS)
    )
    batch_sizes = []
    align_windows = aligner._align_windows

    def spy_align_windows(windows):
        batch_sizes.append(len(windows[0]))
        return align_windows(windows)

    monkeypatch.setattr(aligner, "_align_windows", spy_align_windows)
    for text in ["kalo mirte kalo busd", "busd mirte neu kalo", "neu neu mirte busd"]:
        assert aligner.align(pa.array([text]))["groups"][0].as_py() == format_groups(
            brute_force_alignment(text)
        )
    assert batch_sizes == worked_out


def test_falls_back_to_library_when_merges_are_out_of_id_order(spark, tmp_path):
    definition = json.loads(Path(TOKENIZER_PATHS[0]).read_text(encoding="utf-8"))
    merges = definition["model"]["merges"]
    merges[:300] = reversed(merges[:300])
    (path := tmp_path / "reordered.json").write_text(json.dumps(definition))
    text = TextGenerator().text(300)
    [ids] = (
        load_byte_tokenizer(spark, str(path)).get().encode(pa.array([text])).to_pylist()
    )
    assert ids == Tokenizer.from_file(str(path)).encode(f" {text}").ids
    assert ids != libraries()[0].encode(f" {text}").ids


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        align_tokens(
            documents(spark, ["text"]),
            tokenizer_file(queries.TOKENIZER),
            TOKENIZER_PATHS[1],
        )


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [(1, "one"), (1, "one"), (1, "two"), (None, "one"), (2, None)]
    passthrough_columns = (*CONFLICTING_COLUMNS, "result", "number", "link")
    docs = frame(spark, rows).select(
        "*", *(F.lit("mine").alias(n) for n in (*passthrough_columns, "LINKS"))
    )
    scored = score_links(align_tokens(docs, *TOKENIZER_PATHS)).toArrow().to_pylist()
    expected_sums = {"one": 3, "two": 1, None: 0}
    assert Counter((row["doc_id"], row["text"]) for row in scored) == Counter(rows)
    for row in scored:
        assert row["count_sum"] == expected_sums[row["text"]] and {
            row[name] for name in passthrough_columns
        } == {"mine"}


def test_empty_input_returns_no_rows(spark):
    aligned = align_tokens(frame(spark, []), *TOKENIZER_PATHS)
    assert score_links(aligned).collect() == count_links(aligned).collect() == []
