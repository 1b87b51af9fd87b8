"""Vectorized byte-pair encoding (BPE) and decoding.

The symbols of many words are stored in one flat array. Each round merges the lowest-rank pair of
every word at once, so the number of rounds depends on word length, not word count. Very long words
merge at several positions per round. Encoding and decoding are row-wise and need no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wedgework.llm.batches import (
    WorkerSingleton,
    list_sizes,
    to_list_array,
    sizes_to_offsets,
    run_starts,
    slices_by_size,
    expand_list_indices,
    text_slices,
)
from wedgework.llm.rows import pack_row, unpack_row
from wedgework.llm.tokenizing import TextEncoder, read_tokenizer_definition

_DECODE_BATCH_SIZE = 1 << 18
_UNSUPPORTED_OPTIONS = (
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` by encoding ``text`` with the tokenizer in the given JSON file.

    Special tokens are not added, but are recognised if they appear in the text. Null or empty text
    produces no ids, and long text is never truncated. Rows are encoded independently, so null or
    duplicate document ids have no effect. Empty input returns no rows.
    """
    encoder = _load_encoder(docs, tokenizer_path)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                yield encoder.get().encode(texts[row_slice])

    return docs.withColumn("token_ids", encode_udf(F.col("text").cast("string")))


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded_text`` by decoding ``token_ids``, including special tokens.

    Uses the tokenizer's decoder if it has one, and otherwise joins tokens with spaces. Null and
    unknown ids are skipped, and a null list decodes to an empty string.
    """
    decoder = WorkerSingleton(
        encoded_df.sparkSession, _Decoder, read_tokenizer_definition(tokenizer_path)
    )

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slices_by_size(list_sizes(ids), _DECODE_BATCH_SIZE):
                yield decoder.get().decode(ids[row_slice])

    return encoded_df.withColumn("decoded_text", decode_udf("token_ids"))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task instead of two."""
    encoder = _load_encoder(docs, tokenizer_path)
    decoder = WorkerSingleton(
        docs.sparkSession, _Decoder, read_tokenizer_definition(tokenizer_path)
    )

    @F.arrow_udf("token_ids array<int>, decoded_text string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                ids = encoder.get().encode(texts[row_slice])
                for decode_slice in slices_by_size(list_sizes(ids), _DECODE_BATCH_SIZE):
                    columns = [
                        ids[decode_slice],
                        decoder.get().decode(ids[decode_slice]),
                    ]
                    yield pa.StructArray.from_arrays(
                        columns, ["token_ids", "decoded_text"]
                    )

    packed_df = pack_row(docs, both=round_trip_udf(F.col("text").cast("string")))
    return unpack_row(
        packed_df,
        token_ids=packed_df.both.token_ids,
        decoded_text=packed_df.both.decoded_text,
    )


def _load_encoder(docs: DataFrame, tokenizer_path: str) -> WorkerSingleton:
    def build_encoder(definition: str) -> TextEncoder:
        return TextEncoder(
            definition, MergeTable(json.loads(definition)["model"]).merge
        )

    definition = read_tokenizer_definition(tokenizer_path)
    model = json.loads(definition)["model"]
    if unsupported := [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]:
        raise ValueError(
            f"{tokenizer_path} uses unsupported options: {', '.join(unsupported)}"
        )
    return WorkerSingleton(docs.sparkSession, build_encoder, definition)


class MergeTable:
    """Lookup table of BPE merge rules, sorted by a key that packs each pair's token ids."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ids = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        left, right, self._merged = np.array(ids, np.int32).reshape(-1, 3).T
        self._no_rank = len(ids)
        keys = np.append(_pair_keys(left, right), np.iinfo(np.int64).max)
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]

        # All occurrences of a pair can merge at once, unless a merge can create a lower-rank pair.
        creation_rank = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(creation_rank, self._merged, np.arange(len(ids)))
        self._is_ordered = bool(
            np.all(
                np.maximum(creation_rank[left], creation_rank[right]) < range(len(ids))
            )
        )
        self._longest_token = max(map(len, vocabulary))

        # Token id per character: row 0 non-final, row 1 word-final. The last column is for unknowns.
        characters = {token[0] for token in vocabulary if token[1:] in ("", suffix)}
        self._symbols = np.full((2, max(map(ord, characters)) + 2), -1, np.int32)
        for character in characters:
            forms = character, character + suffix
            self._symbols[:, ord(character)] = [
                vocabulary.get(form, -1) for form in forms
            ]

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Apply the merge rules and return the token ids of each word."""
        symbols, word_ids = self._characters(words)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        done_symbols = [symbols[:0]]
        done_word_ids = [word_ids[:0]]
        while len(symbols):
            starts = run_starts(word_ids)
            sizes = np.diff(starts, append=len(ranks))
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(sizes)
            is_active = min_ranks < self._no_rank
            done_symbols.append(symbols[~is_active])
            done_word_ids.append(word_ids[~is_active])

            can_merge = is_active & (ranks == min_ranks)
            if self._is_ordered and sizes.max() > 4 * self._longest_token:
                can_merge |= self._is_lowest_nearby(ranks)
            left_idx = self._without_overlaps(np.flatnonzero(can_merge), word_ids)
            symbols[left_idx] = self._merged[ranks[left_idx]]
            is_active[left_idx + 1] = False
            left_idx = np.cumsum(is_active)[left_idx] - 1
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            changed_idx = np.concatenate([left_idx[left_idx > 0] - 1, left_idx])
            ranks[changed_idx] = self._ranks_at(changed_idx, symbols, word_ids)

        symbols = np.concatenate(done_symbols)
        word_ids = np.concatenate(done_word_ids)
        sizes = np.bincount(word_ids, minlength=len(words))
        return to_list_array(
            symbols[np.argsort(word_ids, kind="stable")], sizes_to_offsets(sizes)
        )

    def _characters(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sizes = pc.utf8_length(words).to_numpy()
        word_ids, positions = expand_list_indices(sizes)
        utf32_bytes = "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le")
        code_points = np.minimum(
            np.frombuffer(utf32_bytes, "<u4"), self._symbols.shape[1] - 1
        )
        symbols = self._symbols[
            (positions == sizes[word_ids] - 1).view(np.int8), code_points
        ]
        return symbols[symbols >= 0], word_ids[symbols >= 0].astype(np.int32)

    def _ranks_at(
        self, left_idx: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each index in ``left_idx``."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        keys = _pair_keys(symbols[left_idx], symbols[right_idx])
        key_idx = np.searchsorted(self._keys, keys)
        is_pair = (left_idx < right_idx) & (word_ids[left_idx] == word_ids[right_idx])
        return np.where(
            is_pair & (self._keys[key_idx] == keys), self._ranks[key_idx], self._no_rank
        )

    def _is_lowest_nearby(self, ranks: np.ndarray) -> np.ndarray:
        """Flag pairs in a very long word that can safely merge before distant lower-rank pairs.

        An earlier merge can only consume one of a pair's symbols if it originates from a lower-rank
        pair within one token length. Consecutive equal pairs overlap, so the whole run must qualify.
        """
        block_size = self._longest_token
        block_mins = np.pad(
            np.minimum.reduceat(ranks, np.arange(0, len(ranks), block_size)), 1, "edge"
        )
        local_mins = np.minimum.reduce(
            [block_mins[:-2], block_mins[1:-1], block_mins[2:]]
        ).repeat(block_size)
        is_local_min = (ranks == local_mins[: len(ranks)]) & (ranks < self._no_rank)
        starts = run_starts(ranks)
        return np.logical_and.reduceat(is_local_min, starts).repeat(
            np.diff(starts, append=len(ranks))
        )

    def _without_overlaps(
        self, left_idx: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Select non-overlapping pairs, keeping every other one in a run such as ``aaaa``.

        If the merge rules are not ordered, keep only the first candidate in each word.
        """
        if not self._is_ordered:
            return left_idx[run_starts(word_ids[left_idx])]
        starts = run_starts(left_idx - np.arange(len(left_idx)))
        _, positions = expand_list_indices(np.diff(starts, append=len(left_idx)))
        return left_idx[positions % 2 == 0]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class _Decoder:
    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        ids = range(max(tokenizer.get_vocab().values()) + 1)
        self._tokens = pa.array(map(tokenizer.id_to_token, ids), pa.string())
        self._assembler = tokenizer.decoder

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = sizes_to_offsets(list_sizes(id_lists))
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = to_list_array(tokens.drop_null(), offsets)
        if self._assembler is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            map(self._assembler.decode, token_lists.to_pylist()), pa.string()
        )
