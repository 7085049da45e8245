"""Fuzzy hash keys based on the binary Golay code. Fingerprints within Hamming distance 3 always share a key.

The Golay code is a perfect code: every 23-bit word is within distance 3 of exactly one of its 4,096
codewords. Two words that differ in at most two bits are both within distance 1 of some word, and
therefore within distance 4 of that word's codeword. Each word has either one or six codewords within
distance 4, and their indices are used as its keys.

Twelve-bit keys alone would collide far too often, so they are combined with exact-match bits using the
pigeonhole principle. One half of the fingerprint contains at most one of the three differing bits.
Split both halves into thirds and drop the third containing that bit or, if there is none, a third with
a differing bit in the other half. The rest of the first half then matches exactly, and the rest of the
other half differs in at most two bits. This gives six hash tables, with keys of 33 or 34 bits and
about 32 keys per fingerprint in total.
"""

from functools import cache
from itertools import combinations, product

import numpy as np

from farelane.llm.core.arrays import lengths_to_offsets, concat_ranges

MAX_DISTANCE = 3

_WORD_BITS, _CHECK_BITS = 23, 11
_INDEX_BITS = _WORD_BITS - _CHECK_BITS
_SEARCH_RADIUS = 4

# The generator polynomial of the code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101

_BIT_RANGES = ((0, 11), (11, 22), (22, 32))


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of codewords within distance 4 of the 23-bit ``words``, and the input position for each."""
    offsets, error_patterns = _errors_by_syndrome()
    syndromes = _syndromes(words)
    counts = np.diff(offsets)[syndromes]
    positions = np.repeat(np.arange(len(words)), counts)
    return (
        words[positions] ^ error_patterns[concat_ranges(offsets[syndromes], counts)]
    ) >> _CHECK_BITS, positions


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all fuzzy keys of the signed 64-bit ``fingerprints``, and the input position for each key."""
    halves = (fingerprints & 0xFFFFFFFF, (fingerprints >> 32) & 0xFFFFFFFF)
    keys, input_positions = [], []
    for table_id, ((exact_half, fuzzy_half), bit_range) in enumerate(
        product((halves, halves[::-1]), _BIT_RANGES)
    ):
        indices, positions = nearby_codewords(_remove_bit_range(fuzzy_half, *bit_range))
        keys.append(
            (
                table_id << _WORD_BITS
                | _remove_bit_range(exact_half, *bit_range)[positions]
            )
            << _INDEX_BITS
            | indices
        )
        input_positions.append(positions)
    return np.concatenate(keys), np.concatenate(input_positions)


def _remove_bit_range(values: np.ndarray, start_bit: int, stop_bit: int) -> np.ndarray:
    return (values >> stop_bit) << start_bit | values & (2**start_bit - 1)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit) * (_GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS))
    return words


@cache
def _errors_by_syndrome() -> tuple[np.ndarray, np.ndarray]:
    """Return per-syndrome offsets and all error patterns of up to four bits, sorted by syndrome."""
    bit_masks = [1 << bit for bit in range(_WORD_BITS)]
    error_patterns = np.array(
        [
            sum(masks)
            for weight in range(_SEARCH_RADIUS + 1)
            for masks in combinations(bit_masks, weight)
        ]
    )
    syndromes = _syndromes(error_patterns)
    return (
        lengths_to_offsets(np.bincount(syndromes)),
        error_patterns[np.argsort(syndromes, kind="stable")],
    )
