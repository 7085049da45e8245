"""Batch tokenisation of text in any script into lower-cased words, without creating a Python object per word."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from farelane.llm.core.arrays import mix64, lengths_to_offsets
from farelane.llm.core.batches import decode_strings

# Spaces of padding around each text, so character n-grams of length up to MARGIN + 1 never span two texts.
MARGIN = 3

_OTHER, _DIGIT, _MARK, _LETTER, _UNSPACED = range(5)
_CHAR_CLASS_PATTERNS = {
    _DIGIT: r"\p{N}+",
    _MARK: r"\p{M}+",
    _LETTER: r"\p{L}+",
    _UNSPACED: r"(?V1)[[\p{Han}\p{Hiragana}\p{Katakana}]&&\p{L}]+",
}
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenised into words. Each Chinese or Japanese character is a separate word."""

    codes: np.ndarray
    """Lower-cased code points of all texts, with non-word characters set to 0."""
    text_starts: np.ndarray
    """Start offset of each text in ``codes``."""
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    """Index of each text's first word, followed by the total word count."""
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, digits: bool) -> "Words":
        """Tokenise ``texts`` into words of letters and combining marks, including digits if ``digits`` is set."""
        strings = decode_strings(texts)
        padding = " " * MARGIN
        text_starts = (
            lengths_to_offsets([len(text) + MARGIN for text in strings]) + MARGIN
        )
        # Unlike str.lower, Arrow maps code points one-to-one, so the offsets remain valid.
        lowered = pc.utf8_lower(padding.join(["", *strings, ""])).as_py()
        codes = np.frombuffer(lowered.encode("utf-32-le"), np.uint32)
        char_classes = _build_char_class_table().take(codes)
        in_word = char_classes >= (_DIGIT if digits else _MARK)
        is_unspaced = char_classes == _UNSPACED
        is_boundary = (in_word[1:] != in_word[:-1]) | is_unspaced[1:] | is_unspaced[:-1]
        starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
        ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
        has_letter = np.maximum.reduceat(char_classes, text_starts[:-1]) >= _LETTER
        return cls(
            codes * in_word,
            text_starts[:-1],
            starts,
            ends,
            np.searchsorted(starts, text_starts),
            has_letter,
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each word using prefix sums."""
        powers = np.cumprod(np.full(len(self.codes), _HASH_BASE, np.uint64))
        sums = np.cumsum(self.codes * powers)
        inverse = pow(_HASH_BASE, -(len(powers) + 1), 2**64)
        return mix64(
            (sums[self.ends - 1] - sums[self.starts - 1])
            * powers[::-1][self.starts]
            * np.uint64(inverse)
        )

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of every n-gram of ``size`` words within a single text."""
        word_hashes = self.hashes()
        count = max(0, len(word_hashes) - size + 1)
        hashes = word_hashes[:count]
        for shift in range(1, size):
            hashes = hashes * np.uint64(_HASH_BASE) + word_hashes[shift : shift + count]
        text_ends = np.repeat(self.offsets[1:], np.diff(self.offsets))[:count]
        start_indices = np.flatnonzero(np.arange(size, count + size) <= text_ends)
        return mix64(hashes[start_indices]).view(np.int64), start_indices

    def texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1


@cache
def _build_char_class_table() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
