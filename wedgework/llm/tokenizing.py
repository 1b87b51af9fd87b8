"""Batch tokenisation that encodes each distinct word only once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wedgework.llm.batches import (
    EncodedWords,
    concat_lists,
    to_list_array,
    sizes_to_offsets,
)

# Maximum number of words cached per worker, at about 40 bytes each.
REMEMBERED_WORDS = 1_500_000

# Latin-1 letters and trailing punctuation, which Unicode normalisation never changes or combines.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!,.:;?]*)")

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SPELLING = [
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]

Merger = Callable[[pa.Array], pa.ListArray]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read a BPE tokenizer's JSON definition, raising ``ValueError`` on unsupported options."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    unsupported_options = ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
        config["normalizer"]
    )
    if config["model"].get("type", "BPE") != "BPE" or config["model"].get("dropout"):
        raise ValueError(f"{path} is not a BPE tokenizer without dropout")
    if any(
        token[option]
        for token in config["added_tokens"]
        for option in unsupported_options
    ):
        raise ValueError(f"{path} has added tokens that are not matched literally")
    return definition


class TextEncoder:
    """Encodes text like the tokenizers library, with no special tokens, truncation or padding.

    The library normalises and pre-tokenises the text. ``merge`` maps the pre-tokens to ids and
    defaults to the library's own model. Two fast paths are enabled only if probe inputs show that
    the tokenizer supports them: splitting on whitespace first so that words can be cached, and
    pre-tokenising plain words without the full normaliser, which costs more than the BPE merges.
    """

    def __init__(self, definition: str, merge: Merger | None = None):
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._model = None if merge else tokenizer.model
        self._merge = merge or self._merge_by_library
        added_vocab = {
            token.content: id_
            for id_, token in tokenizer.get_added_tokens_decoder().items()
        }
        added_pattern = "|".join(
            map(re.escape, sorted(added_vocab, key=len, reverse=True))
        )
        self._added_token = re.compile(f"({added_pattern or '(?!)'})")
        self._added_pieces = pa.array(
            [_mark_added_token(token) for token in added_vocab], pa.string()
        )
        self._added_ids = pa.array(
            [[id_] for id_ in added_vocab.values()], pa.list_(pa.int32())
        )
        self._words, self._word_ids = pa.array([], pa.string()), self._added_ids[:0]

        probes = [
            f"a{chr(code)}{suffix}" for code in range(256) for suffix in ("", "b", ".")
        ]
        probes = [word for word in probes if _PLAIN_WORD.fullmatch(word)]
        self._knows_plain_words = all(
            _split_plain_word(word) == self._cut(word) for word in probes
        )
        expected = self._cut("a.") + self._cut("b")
        self._ignores_spaces = all(
            self._cut(f"a.{space}b") == expected for space in " \t\n\v\f\r"
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null."""
        # Arrow would otherwise retain memory allocated for earlier batches.
        pa.default_memory_pool().release_unused()
        if not self._ignores_spaces:
            return self._encode_each(texts.fill_null(""))
        words = EncodedWords.of(texts.cast(pa.string()))
        return concat_lists(
            self._ids_of(words.distinct).take(words.codes),
            sizes_to_offsets(words.counts),
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        word_ids = pa.concat_arrays([self._word_ids, self._encode_each(new_words)])
        # Frequent words tend to appear early, so keep the oldest entries when the cache is full.
        self._words = pa.concat_arrays([self._words, new_words])[:REMEMBERED_WORDS]
        self._word_ids = word_ids[:REMEMBERED_WORDS]
        return word_ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        pre_tokenized = [
            (self._knows_plain_words and _split_plain_word(text)) or self._cut(text)
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        pre_tokenized = pa.array(pre_tokenized, pa.list_(pa.string()))
        pieces = pre_tokenized.flatten().dictionary_encode()
        added_ids = self._added_ids.take(
            pc.index_in(pieces.dictionary, self._added_pieces)
        )
        ids = pc.coalesce(added_ids, self._merge(pieces.dictionary))
        return concat_lists(ids.take(pieces.indices), pre_tokenized.offsets.to_numpy())

    def _cut(self, text: str) -> list[str]:
        pieces = []
        for index, part in enumerate(self._added_token.split(text)):
            if index % 2:
                pieces.append(_mark_added_token(part))
                continue
            if self._normalizer is not None:
                part = self._normalizer.normalize_str(part)
            if self._pre_tokenizer is None:
                pieces.append(part)
            else:
                pieces.extend(
                    piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(part)
                )
        return pieces

    def _merge_by_library(self, pieces: pa.Array) -> pa.ListArray:
        ids, offsets = [], [0]
        for tokens in map(self._model.tokenize, pieces.to_numpy(zero_copy_only=False)):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))


def _split_plain_word(word: str) -> list[str] | None:
    match = _PLAIN_WORD.fullmatch(word)
    if match is None:
        return None
    letters, punctuation = match[1].lower(), match[2]
    if not letters.isascii():
        letters = letters.encode().decode("latin-1").translate(BYTE_SPELLING)
    return [letters, punctuation] if punctuation else [letters]


def _mark_added_token(added_token: str) -> str:
    """Prefix an added token to distinguish it from text that normalises to the same string."""
    return f"\0 {added_token}"
