"""Tokenizers that preserve text byte for byte, so every token maps to a byte offset.

Supports byte-level BPE from a ``.json`` file and SentencePiece from a ``.model`` file. Both encode
the full text with a leading space and treat special token strings as plain text.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wedgework.llm.batches import WorkerSingleton, to_list_array
from wedgework.llm.tokenizing import BYTE_SPELLING, read_tokenizer_definition

# Regex that the byte-level pre-tokenizer uses to split text.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Characters with no known category. Libraries with different Unicode tables may disagree on these.
_UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}]"

# A million consecutive spaces overflow the stack of tiktoken's regex engine.
_MAX_TIKTOKEN_TEXT_LENGTH = 500_000

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class ByteTokenizer:
    """Maps texts to token ids with ``encode``, and token ids to bytes with ``spellings``."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], token_bytes: pa.BinaryArray
    ):
        self.encode, self.spellings = encode, token_bytes
        self.lengths = pc.binary_length(token_bytes).to_numpy()
        self.is_space_marked = pc.starts_with(token_bytes, " ").to_numpy(
            zero_copy_only=False
        )

    def spell(self, ids: pa.ListArray) -> pa.BinaryArray:
        return pc.binary_join(
            to_list_array(self.spellings.take(ids.values), ids.offsets), b""
        )


def load_byte_tokenizer(spark: SparkSession, path: str) -> WorkerSingleton:
    """Load a per-worker :class:`ByteTokenizer`. Only the driver needs access to ``path``."""
    if path.endswith(".model"):
        return WorkerSingleton(spark, _from_sentencepiece, Path(path).read_bytes())
    definition = read_tokenizer_definition(path)
    if (json.loads(definition)["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level tokenizer")
    return WorkerSingleton(
        spark, _from_byte_level, definition, _merges_follow_ids(definition)
    )


def _from_sentencepiece(model: bytes) -> ByteTokenizer:
    processor = SentencePieceProcessor(model_proto=model)

    def get_token_bytes(id_: int) -> bytes:
        piece = processor.id_to_piece(id_)
        if processor.is_byte(id_):
            return bytes.fromhex(piece[3:5])
        return piece.replace("▁", " ").encode()

    def encode(texts: pa.Array) -> pa.ListArray:
        return pa.array(map(processor.encode, texts.to_pylist()), _TOKEN_IDS_TYPE)

    return ByteTokenizer(
        encode, pa.array(map(get_token_bytes, range(len(processor))), pa.binary())
    )


def _from_byte_level(definition: str, merges_follow_ids: bool) -> ByteTokenizer:
    """Build a byte-level BPE tokenizer.

    Uses tiktoken, which is four times as fast, wherever it is guaranteed to return the same ids as
    Hugging Face ``tokenizers``.
    """
    config = json.loads(definition)
    char_to_byte = {c: byte for byte, c in enumerate(BYTE_SPELLING)}
    ranks = {
        bytes(map(char_to_byte.get, token)): id_
        for token, id_ in _base_vocab(config).items()
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    id_to_bytes = {id_: token_bytes for token_bytes, id_ in ranks.items()}
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }

    @cache
    def get_hf_tokenizer() -> Tokenizer:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode_text(text: str, has_unassigned: bool) -> list[int]:
        if (
            merges_follow_ids
            and not has_unassigned
            and len(text) <= _MAX_TIKTOKEN_TEXT_LENGTH
        ):
            return encoding.encode_ordinary(f" {text}")
        return get_hf_tokenizer().encode(f" {text}", add_special_tokens=False).ids

    def encode(texts: pa.Array) -> pa.ListArray:
        has_unassigned = pc.match_substring_regex(texts, _UNASSIGNED_CHAR_PATTERN)
        return pa.array(
            map(encode_text, texts.to_pylist(), has_unassigned.to_pylist()),
            _TOKEN_IDS_TYPE,
        )

    vocab_bytes = (id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1))
    return ByteTokenizer(encode, pa.array(vocab_bytes, pa.binary()))


def _base_vocab(config: dict) -> dict[str, int]:
    added = {token["content"] for token in config["added_tokens"]}
    return {
        token: id_
        for token, id_ in config["model"]["vocab"].items()
        if token not in added
    }


def _merges_follow_ids(definition: str) -> bool:
    """Check whether this tokenizer is equivalent to always merging into the smallest token id.

    This holds if it uses standard pre-tokenization, its merges are ordered by resulting token id,
    and tokenizing the bytes of any token returns that same token.
    """
    config = json.loads(definition)
    model = Tokenizer.from_str(definition).model
    pre_tokenizer = config["pre_tokenizer"]
    vocab = _base_vocab(config)
    merged_ids = [
        model.token_to_id("".join(pair).replace(" ", ""))
        for pair in config["model"]["merges"]
    ]
    return (
        not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or model.ignore_merges
        )
        and pre_tokenizer.get("use_regex", True)
        and all(token["special"] for token in config["added_tokens"])
        and vocab.keys() >= set(BYTE_SPELLING)
        and merged_ids == sorted(set(merged_ids))
        and all(
            [part.id for part in model.tokenize(t)] == [id_] for t, id_ in vocab.items()
        )
    )
