"""Suffix sorting with the difference cover {1, 2} modulo 3 (DC3; Karkkainen, Sanders and Burkhardt, 2006).

The triples at the sampled positions (those not divisible by three) are replaced by their ranks, and the
reduced string is sorted recursively. Any two suffixes align on sampled positions within two symbols,
so the sample ranks are enough to merge all suffixes. Only the first ``length`` symbols of each suffix
are compared. That length shrinks to a third at each level, which keeps the recursion shallow.

The algorithm is defined once, as steps that build records from strings and rank them. A sorter executes
the steps, either on arrays within a single task or on blocks distributed across the cluster.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np

from farelane.llm.core.arrays import changes

type Records = Sequence[np.ndarray]

_KEY_BITS = 63


@dataclass(frozen=True)
class SortStep:
    """``records`` builds equal-length fields from strings. ``rank`` ranks the records; ties share a rank."""

    records: Callable[..., Records]
    rank: Callable[[Records], np.ndarray]


class Sorter[Text](Protocol):
    def ranks(self, step: SortStep, *strings: Text) -> Text:
        """Return the ranks of the step's records as a new string of symbols."""

    def repeats(self, step: SortStep, *strings: Text) -> Text:
        """Return a flag for each of the step's records, true if it duplicates an earlier record."""


class TaskSorter:
    """In-memory sorter for strings stored as NumPy arrays."""

    def ranks(self, step: SortStep, *strings: np.ndarray) -> np.ndarray:
        return step.rank(step.records(*strings))

    def repeats(self, step: SortStep, *strings: np.ndarray) -> np.ndarray:
        return flag_duplicate_ranks(self.ranks(step, *strings))


def find_repeated_prefixes[Text](
    sorter: Sorter[Text], text: Text, wanted: Text, length: int
) -> Text:
    """Among the suffixes selected by ``wanted``, flag those whose first ``length`` symbols match an earlier one."""
    return sorter.repeats(
        _build_merge_step(length), text, _rank_sample(sorter, text, length), wanted
    )


def flag_duplicate_ranks(ranks: np.ndarray) -> np.ndarray:
    """Flag all but the first occurrence of each rank by comparing neighbours in the stably sorted suffix array."""
    suffix_array, is_group_start = sort_records([ranks])
    is_duplicate = np.empty(len(ranks), bool)
    is_duplicate[suffix_array] = ~is_group_start
    return is_duplicate


def sort_records(fields: Records) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order and a mask of the sorted records that differ from their predecessor.

    Fields must be non-negative. An integer sort on the leading bits leaves nearly sorted input for later passes.
    """
    size = len(fields[0])
    index_bits = size.bit_length()
    key, bits, remaining_fields = _extend_key(
        np.zeros(size, np.int64), 0, fields, slice(None)
    )
    prefix_key = key >> max(0, bits + index_bits - _KEY_BITS) << index_bits
    prefix_key |= np.arange(size)
    prefix_key.sort()
    order = prefix_key & (2**index_bits - 1)
    key = key[order]
    while True:
        if np.any(key[1:] < key[:-1]):
            permutation = np.argsort(key, kind="stable")
            order, key = order[permutation], key[permutation]
        is_group_start = changes(key)
        if not remaining_fields:
            return order, is_group_start
        key, _, remaining_fields = _extend_key(
            np.cumsum(is_group_start), index_bits, remaining_fields, order
        )


def _extend_key(
    key: np.ndarray, bits: int, fields: Records, order: np.ndarray | slice
) -> tuple[np.ndarray, int, Records]:
    """Append as many fields as fit to a ``bits``-bit sort key. Dense-rank the first field if it is too wide."""
    for index, field in enumerate(fields):
        width = int(field.max(initial=0)).bit_length()
        if bits + width > _KEY_BITS:
            if index:
                return key, bits, list(fields[index:])
            field, width = (
                np.unique(field, return_inverse=True)[1],
                len(field).bit_length(),
            )
        key <<= width
        key |= field[order]
        bits += width
    return key, bits, []


def _rank_sample[Text](sorter: Sorter[Text], text: Text, length: int) -> Text:
    """Rank the sampled suffixes by the complete triples that fit in ``length`` symbols at any offset from 0 to 2."""
    triple_ranks = sorter.ranks(SortStep(_sampled_triples, _rank_tuples), text)
    n_triples = _count_triples(length)
    if _count_triples(n_triples) < 1:
        return sorter.ranks(
            SortStep(partial(_windows, n_triples), _rank_tuples), triple_ranks
        )
    return sorter.ranks(
        _build_merge_step(n_triples),
        triple_ranks,
        _rank_sample(sorter, triple_ranks, n_triples),
    )


def _count_triples(length: int) -> int:
    return (length - 2) // 3


def _build_merge_step(length: int) -> SortStep:
    return SortStep(partial(_build_merge_records, length), _rank_merged)


def _sampled_triples(text: np.ndarray) -> Records:
    """Return the triples at positions 1, 4, 7, ... then 2, 5, 8, ..., so that consecutive triples stay adjacent."""
    shifted = _windows(3, np.pad(text, (0, 2)))
    return [np.concatenate([symbols[1::3], symbols[2::3]]) for symbols in shifted]


def _windows(length: int, text: np.ndarray) -> Records:
    count = max(0, len(text) - length + 1)
    return [text[shift : shift + count] for shift in range(length)]


def _build_merge_records(
    length: int,
    text: np.ndarray,
    sample_ranks: np.ndarray,
    wanted: np.ndarray | None = None,
) -> Records:
    """Build a record per suffix: sample ranks at offsets 0-2 (0 if unsampled), then leading and trailing symbols."""
    ranks = np.zeros(len(text), sample_ranks.dtype)
    n_mod1 = len(ranks[1::3])
    n_mod2 = len(ranks[2::3])
    ranks[1::3], ranks[2::3] = np.split(
        np.pad(sample_ranks, (0, n_mod1 + n_mod2 - len(sample_ranks))) + 1, [n_mod1]
    )
    symbols = _windows(length, text)
    fields = [
        *_windows(length, ranks)[:3],
        *symbols[:2],
        *symbols[3 * _count_triples(length) :],
    ]
    return (
        fields
        if wanted is None
        else [field[wanted[: len(field)] > 0] for field in fields]
    )


def _rank_tuples(fields: Records) -> np.ndarray:
    order, is_group_start = sort_records(fields)
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_group_start, dtype=np.int32)
    return ranks


def _rank_merged(fields: Records) -> np.ndarray:
    """Rank each suffix by counting smaller suffixes, merging the three residue classes pairwise.

    The two classes sampled at an offset are compared by leading symbols, sample rank and trailing symbols.
    The first class counts smaller suffixes in both classes; the second counts only those in the first.
    """
    ranks = fields[:3]
    heads = fields[3:5]
    tails = fields[5:]
    n_smaller = np.zeros(len(fields[0]), np.int32)
    for offset in range(3):
        indices = np.flatnonzero(ranks[offset] > 0)
        order, is_group_start = sort_records(
            [
                field[indices]
                for field in (*heads[:offset], ranks[offset], *tails[offset:])
            ]
        )
        indices = indices[order]
        in_first_class = ranks[(offset + 1) % 3][indices] > 0
        group_starts = np.maximum.accumulate(
            np.arange(len(indices), dtype=np.int32) * is_group_start
        )
        first_class_before = np.cumsum(in_first_class, dtype=np.int32) - in_first_class
        n_smaller[indices] += np.where(
            in_first_class, group_starts, first_class_before.take(group_starts)
        )
    return n_smaller
