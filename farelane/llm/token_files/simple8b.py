"""Simple-8b: word-aligned encoding of small integers (Anh and Moffat, 2010).

The top four bits of each 64-bit word select how many equal-width codes its other 60 bits hold. Each id
is encoded as id + 1. Code 0 is an escape: the id is too large to pack four to a word and is stored in a
separate array. Every block of ``BLOCK_IDS`` ids starts a new word, and each block's word and escape
offsets are stored, so any contiguous range of blocks can be decoded independently.
"""

from dataclasses import dataclass

import numpy as np

from farelane.llm.core.arrays import lengths_to_offsets

# Codes per word and bits per code, indexed by selector.
VALUES_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BIT_WIDTHS = 60 // VALUES_PER_WORD

BLOCK_IDS = 1024
FIRST_ESCAPED_ID = 2**15 - 1

_SELECTOR_SHIFT = 60
_IDS_PER_BATCH = 512 * BLOCK_IDS


@dataclass(frozen=True)
class Packed:
    """Encoded ids. Both offset arrays have one entry per block plus a final end offset."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> Packed:
    """Encode unsigned 32-bit ids, greedily packing as many as fit into each word."""
    words = [np.empty(0, np.uint64)]
    words_per_block = [np.empty(0, np.int64)]
    for start in range(0, len(ids), _IDS_PER_BATCH):
        batch = ids[start : start + _IDS_PER_BATCH]
        codes = np.where(batch < FIRST_ESCAPED_ID, batch + 1, 0).astype(np.uint16)
        selectors = _choose_selectors(codes)
        starts = _find_word_starts(selectors)
        words.append(_pack(codes, starts, selectors[starts]))
        words_per_block.append(np.bincount(starts // BLOCK_IDS))
    word_offsets = lengths_to_offsets(np.concatenate(words_per_block))
    escape_indices = np.flatnonzero(ids >= FIRST_ESCAPED_ID)
    escape_offsets = np.searchsorted(
        escape_indices, BLOCK_IDS * np.arange(len(word_offsets))
    )
    return Packed(
        np.concatenate(words), ids[escape_indices], word_offsets, escape_offsets
    )


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode a contiguous range of whole blocks. All words with the same selector are unpacked together."""
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    offsets = lengths_to_offsets(VALUES_PER_WORD[selectors])
    codes = np.empty(offsets[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        slots, shifts = _slot_layout(selector)
        codes[offsets[indices] + slots] = (words[indices] >> shifts) & np.uint64(
            2 ** BIT_WIDTHS[selector] - 1
        )
    ids = codes - 1
    ids[codes == 0] = escapes
    return ids


def _choose_selectors(codes: np.ndarray) -> np.ndarray:
    """For each position, choose the selector that packs the most codes without crossing a block boundary.

    If a selector fits, so does every sparser one, so counting the selectors that fit gives the densest.
    """
    sentinel = 2**31
    window_max = np.pad(
        codes.astype(np.uint32), (0, -len(codes) % BLOCK_IDS), constant_values=sentinel
    )
    window_max = window_max.reshape(-1, BLOCK_IDS)
    selectors = np.full(window_max.shape, len(VALUES_PER_WORD) - 1, np.uint8)
    for selector in reversed(range(len(VALUES_PER_WORD) - 1)):
        step = VALUES_PER_WORD[selector] - VALUES_PER_WORD[selector + 1]
        window_max = np.maximum(window_max[:, :-step], window_max[:, step:])
        fits = window_max < 2 ** int(BIT_WIDTHS[selector])
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()[: len(codes)]


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the position of each word's first code, advancing through all blocks at once."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + VALUES_PER_WORD[selectors[positions]]
        positions = positions[
            (positions % BLOCK_IDS > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def _pack(codes: np.ndarray, starts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        slots, shifts = _slot_layout(selector)
        words[indices] |= np.bitwise_or.reduce(
            codes[starts[indices] + slots].astype(np.uint64) << shifts, axis=0
        )
    return words


def _slot_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and bit offset of each slot in a word, as column vectors."""
    slots = np.arange(VALUES_PER_WORD[selector])[:, None]
    return slots, (slots * BIT_WIDTHS[selector]).astype(np.uint64)
