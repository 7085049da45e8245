"""Encode text with the tokenizers library, using a bounded word cache when it does not affect the token ids."""

import os
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from farelane.llm.core.arrays import lengths_to_offsets
from farelane.llm.core.batches import (
    binary_array,
    byte_strings,
    flatten_bytes,
    decode_strings,
)

CACHED_WORDS = 680_000
CACHED_WORD_BYTES = 64

_WORDS_PER_CALL = 512
_MARKER = "^"

# If this text encodes the same whole and word by word, the tokenizer drops whitespace and treats words independently.
_SPACING_PROBE = "  It's a\ttest, Mostly. Yes,\n\nof 12 345 spaces .\r\n\x0bÉtude \u0301x\x0c(end) 's "


class TextEncoder:
    """Encodes whole texts without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._known: dict[bytes, bytes] = {}
        self._marker_ids = self._ids(_MARKER)
        self.by_word = len(self._marker_ids) == 1 and self._drops_white_space()
        self._bares_words = self._ignores_capitals_and_stops()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text. Nulls are treated as empty."""
        if not self.by_word:
            encoded = [self._ids(text) for text in decode_strings(texts)]
            return np.fromiter(
                chain.from_iterable(encoded), np.uint32
            ), lengths_to_offsets([len(ids) for ids in encoded])
        word_lists = pc.ascii_split_whitespace(
            _normalize_words(texts) if self._bares_words else texts.fill_null("")
        )
        words = pc.dictionary_encode(word_lists.values)
        id_bytes, word_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(np.uint32),
            word_offsets[word_lists.offsets.to_numpy()] // 4,
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's packed ids. The cache never evicts: the first words seen tend to be the most common."""
        words = byte_strings(distinct_words)
        cached = pa.array(list(map(self._known.get, words)), pa.binary())
        misses = byte_strings(distinct_words.filter(cached.is_null()))
        encoded = self._encode_words(misses)
        entries = (
            pair
            for pair in zip(misses, byte_strings(encoded), strict=True)
            if len(pair[0]) <= CACHED_WORD_BYTES
        )
        self._known.update(islice(entries, max(0, CACHED_WORDS - len(self._known))))
        return pc.replace_with_mask(cached, cached.is_null(), encoded)

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        """Return each word's packed ids, batching marker-delimited words into one tokenizer call.

        A word containing the marker causes a count mismatch, so the batch is bisected to isolate it.
        """
        if len(words) <= _WORDS_PER_CALL:
            ids = np.array(
                self._ids(
                    f" {_MARKER} ".encode().join([*words, b""]).decode(errors="replace")
                ),
                np.uint32,
            )
            markers = (
                np.flatnonzero(ids == self._marker_ids[0])
                if len(words) != 1
                else np.array([len(ids) - 1])
            )
            if len(markers) == len(words):
                return binary_array(
                    np.delete(ids, markers),
                    np.append(0, markers - np.arange(len(markers))),
                )
        middle = len(words) // 2
        return pa.concat_arrays(
            [self._encode_words(words[:middle]), self._encode_words(words[middle:])]
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _drops_white_space(self) -> bool:
        per_word_ids = [
            token for word in _SPACING_PROBE.split() for token in self._ids(word)
        ]
        return per_word_ids == self._ids(_SPACING_PROBE) and all(
            token.split() == [token] for token in self._added
        )

    def _ignores_capitals_and_stops(self) -> bool:
        (normalized,) = decode_strings(_normalize_words(pa.array([_SPACING_PROBE])))
        may_alter_added_tokens = any(
            token[0].isalpha() or token[-1] in ".," for token in self._added
        )
        return (
            self._ids(normalized) == self._ids(_SPACING_PROBE)
            and not may_alter_added_tokens
        )


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> TextEncoder:
    """Load an encoder from a tokenizer's JSON definition. Workers reuse it and its word cache across tasks."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def _normalize_words(texts: pa.Array) -> pa.Array:
    """Lowercase initial capitals and split off trailing commas and periods so word variants share a cache entry."""
    content, offsets = flatten_bytes(texts)
    is_lower = content - ord("a") < 26
    is_space = content == ord(" ")
    inner = content[1:-1]
    capitals = (
        np.flatnonzero(is_space[:-2] & (inner - ord("A") < 26) & is_lower[2:]) + 1
    )
    punctuation = (
        np.flatnonzero(
            is_lower[:-2] & ((inner == ord(",")) | (inner == ord("."))) & is_space[2:]
        )
        + 1
    )
    lowercased = content.copy()
    lowercased[capitals] += ord("a") - ord("A")
    normalized = np.insert(lowercased, punctuation, ord(" "))
    return binary_array(
        normalized, offsets + np.searchsorted(punctuation, offsets)
    ).view(pa.string())
