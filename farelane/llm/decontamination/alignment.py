"""Batched Smith-Waterman local alignment of word sequences."""

from dataclasses import dataclass

import numpy as np

from farelane.llm.core.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1


@dataclass(frozen=True)
class Alignments:
    """Best score per pair and its word span ``[first, stop)`` in the passage. Ties prefer the later start."""

    scores: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray


def align(
    items: np.ndarray,
    item_offsets: np.ndarray,
    passages: np.ndarray,
    passage_offsets: np.ndarray,
) -> Alignments:
    """Align the n-th item with the n-th passage; both are segments of word hashes.

    The scoring matrices of all pairs are concatenated horizontally and filled one item word at a time,
    keeping only the last row. Each cell packs its score times ``scale`` plus the alignment's start
    column, so no traceback is needed. Horizontal gaps are computed with a cumulative maximum, and
    ``bias`` prevents it from carrying over between pairs.
    """
    order = np.argsort(-np.diff(item_offsets), kind="stable")
    item_starts = item_offsets[order]
    item_lengths = np.diff(item_offsets)[order]
    widths = np.diff(passage_offsets)[order] + 1
    pair_offsets = lengths_to_offsets(widths)
    pair_ids = offsets_to_segment_ids(pair_offsets)
    col_indices = np.arange(pair_offsets[-1]) - pair_offsets[pair_ids]
    words = np.concatenate([np.zeros(1, passages.dtype), passages])[
        concat_ranges(passage_offsets[order], widths)
    ]

    scale = int(widths.max())
    bias = (
        pair_ids * (MATCH_SCORE * item_lengths[0] - GAP_SCORE * scale + 1)
        - GAP_SCORE * col_indices
    ) * scale
    row, col_max = col_indices, col_indices.copy()
    for position in range(item_lengths[0]):
        num_active = np.count_nonzero(item_lengths > position)
        size = pair_offsets[num_active]
        is_match = words[:size] == np.repeat(
            items[item_starts[:num_active] + position], widths[:num_active]
        )
        cells = np.maximum(row[:size] + GAP_SCORE * scale, col_indices[:size])
        np.maximum(
            cells[1:],
            row[: size - 1]
            + np.where(is_match[1:], MATCH_SCORE * scale, MISMATCH_SCORE * scale),
            out=cells[1:],
        )
        cells[pair_offsets[:num_active]] = 0
        row = np.maximum.accumulate(cells + bias[:size]) - bias[:size]
        np.maximum(col_max[:size], row, out=col_max[:size])

    pair_max = np.maximum.reduceat(col_max, pair_offsets[:-1])
    stops = np.minimum.reduceat(
        np.where(col_max == pair_max[pair_ids], col_indices, scale), pair_offsets[:-1]
    )
    inverse_order = np.argsort(order)
    return Alignments(
        (pair_max // scale)[inverse_order],
        (pair_max % scale)[inverse_order],
        stops[inverse_order],
    )
