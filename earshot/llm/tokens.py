"""Batch tokenization with a word-level cache, so each distinct word is encoded only once."""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import batched, chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from earshot.llm.words import sizes_to_bounds

DEFAULT_FILE = "byte_bpe_50k.json"

_LETTER, _SYMBOL, _SPACE, _NEWLINE, _OTHER = range(5)
_BYTE_CLASSES = bytes(
    (
        _LETTER
        if bytes([byte]).isalpha()
        else {32: _SPACE, 10: _NEWLINE}.get(
            byte, _SYMBOL if 32 < byte < 127 else _OTHER
        )
    )
    for byte in range(256)
)

# Words per tokenizer call, and the cache size above which an encoder clears its word cache.
_WORDS_PER_CALL = 200
MAX_KNOWN_WORDS = 1_000_000


def load_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the byte-level BPE in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """Computes the ids of ``tokenizer.encode(text, add_special_tokens=False)`` using a word cache.

    A plain byte-level tokenizer encodes each word independently, so new words are encoded in bulk
    and cached, which is several times faster. Texts that contain a special token, and all texts
    for other kinds of tokenizer, bypass the cache.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._special = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        self._can_split = bool(added_tokens) and _encodes_words_independently(
            self._tokenizer
        )
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._forget()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        special = [token.encode() for token in self._special]
        is_plain = [
            self._can_split and not any(s in text for s in special) for text in texts
        ]
        plain_texts = list(compress(texts, is_plain))
        plain_ids = iter(self._encode_by_words(plain_texts) if plain_texts else ())
        return [
            next(plain_ids) if use_cache else self._encode_whole([text.decode()])
            for text, use_cache in zip(texts, is_plain)
        ]

    def _encode_whole(self, texts: Iterable[str]) -> np.ndarray:
        encode = self._tokenizer.encode_batch_fast
        ids = (encode([text], add_special_tokens=False)[0].ids for text in texts)
        return np.fromiter(chain.from_iterable(ids), np.uint32)

    def _encode_by_words(self, texts: list[bytes]) -> list[np.ndarray]:
        data = b"".join(texts)
        text_bounds = sizes_to_bounds(np.array([len(text) for text in texts]))
        splits = _find_safe_split_points(data, text_bounds)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(splits) - 1, buffers
        ).dictionary_encode()
        cache_indices = self._number(words.dictionary)
        token_ids = self._ids.take(cache_indices).take(words.indices)
        text_ends = token_ids.offsets.to_numpy()[
            np.searchsorted(splits, text_bounds[1:-1])
        ]
        return np.split(token_ids.values.to_numpy(), text_ends)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _number(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._words) > MAX_KNOWN_WORDS:
            self._forget()
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        """Encode words in concatenated batches and add them to the cache.

        A leading space followed by a letter already marks a word boundary. Other words are
        prefixed with a special token as a separator.
        """
        separator, separator_id = min(self._special.items())
        delimited = (
            word if word[0] == " " and word[1:2].isalpha() else separator + word
            for word in words.to_pylist()
        )
        ids = self._encode_whole(map("".join, batched(delimited, _WORDS_PER_CALL)))
        ids = ids[ids != separator_id]
        word_bounds = sizes_to_bounds(pc.binary_length(words).to_numpy())
        bounds = np.searchsorted(
            sizes_to_bounds(self._token_bytes[ids]), word_bounds
        ).astype(np.int32)
        self._ids = pa.concat_arrays([self._ids, pa.ListArray.from_arrays(bounds, ids)])
        self._words = pa.concat_arrays([self._words, words])


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(splitter, pre_tokenizers.ByteLevel) and tokenizer.normalizer is None
    )
    if not is_byte_level or splitter.add_prefix_space or not splitter.use_regex:
        return False
    return all(tokenizer.token_to_id(byte) is not None for byte in splitter.alphabet())


def _find_safe_split_points(data: bytes, text_bounds: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, based on ASCII only."""
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (before == _LETTER) & (after == _SYMBOL)
    is_split[1:-1] |= (before <= _SYMBOL) & ((after == _SPACE) | (after == _NEWLINE))
    is_split[:-2] |= (before == _SPACE) & (after == _LETTER)
    is_split[text_bounds] = True
    return np.flatnonzero(is_split)
