"""Exact counts over whole texts, and the quality model features derived from them.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelane.llm.core.arrays import changes, offsets_to_segment_ids
from farelane.llm.core.batches import flatten_bytes

COUNT_DESCRIPTIONS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of three words that occur more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_short_words": "words of at most three bytes, which are mostly function words",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_exclamations": "exclamation marks",
}

_COUNTED_BYTES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
    # Whitespace and UTF-8 continuation bytes.
    "not_word_chars": string.whitespace.encode() + bytes(range(0x80, 0xC0)),
}
_SHORT_WORD_BYTES = 3


@dataclass(frozen=True)
class Feature:
    """A model feature: ``count``, divided by ``unit`` if one is set.

    ``direction`` is the monotonic constraint on the score: 1 for non-decreasing, -1 for non-increasing, 0 for none.
    """

    count: str
    unit: str | None
    direction: int


FEATURES = (
    Feature("n_words", None, 1),
    Feature("word_chars", "n_words", 0),
    Feature("n_words", "n_lines", 0),
    Feature("n_symbols", "n_words", -1),
    Feature("n_dup_lines", "n_lines", -1),
    Feature("n_repeat_words", "n_words", -1),
    Feature("n_distinct_words", "n_words", 0),
    Feature("n_short_words", "n_words", 0),
    Feature("n_capitals", "word_chars", -1),
    Feature("n_digits", "word_chars", -1),
    Feature("n_exclamations", "n_words", -1),
)


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts in ``COUNT_DESCRIPTIONS`` for each text. All are 0 for a null or empty text."""
    texts = texts.fill_null("")
    counts = _character_counts(texts) | _word_counts(texts) | _line_counts(texts)
    return {name: counts[name] for name in COUNT_DESCRIPTIONS}


def build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return a matrix with one row per document and one column per entry in ``FEATURES``. Zero denominators become 1."""
    columns = [
        counts[feature.count]
        / (np.maximum(counts[feature.unit], 1) if feature.unit else 1)
        for feature in FEATURES
    ]
    return np.column_stack(columns)


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    text_bytes, offsets = flatten_bytes(texts)
    n_categories = len(_COUNTED_BYTES) + 1
    byte_to_category = np.full(256, n_categories - 1, np.uint8)
    for category, byte_values in enumerate(_COUNTED_BYTES.values()):
        byte_to_category[list(byte_values)] = category
    histogram = np.bincount(
        offsets_to_segment_ids(offsets) * n_categories
        + byte_to_category.take(text_bytes),
        minlength=len(texts) * n_categories,
    )
    counts = {
        name: histogram[category::n_categories]
        for category, name in enumerate(_COUNTED_BYTES)
    }
    return counts | {"word_chars": np.diff(offsets) - counts["not_word_chars"]}


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts)
    token_lengths = pc.binary_length(tokens.values).to_numpy()
    row_ids = offsets_to_segment_ids(tokens.offsets.to_numpy())[token_lengths > 0]
    word_ids = _factorize(tokens.values)[token_lengths > 0]

    # Factorize after each step so the composite keys fit in 64 bits without collisions.
    base = len(token_lengths)
    doc_word_ids = _factorize(row_ids * base + word_ids)
    trigram_ids = _factorize(
        _factorize(doc_word_ids[:-2] * base + word_ids[1:-1]) * base + word_ids[2:]
    )
    valid_starts = np.flatnonzero(row_ids[:-2] == row_ids[2:])
    repeated_starts = valid_starts[
        np.bincount(trigram_ids[valid_starts])[trigram_ids[valid_starts]] > 1
    ]
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    for shift in range(3):
        in_repeated_trigram[repeated_starts + shift] = True

    row_ids_by_statistic = {
        "n_words": row_ids,
        "n_repeat_words": row_ids[in_repeated_trigram],
        "n_distinct_words": row_ids[_is_first_occurrence(doc_word_ids)],
        "n_short_words": row_ids[token_lengths[token_lengths > 0] <= _SHORT_WORD_BYTES],
    }
    return {
        name: np.bincount(matched_row_ids, minlength=len(texts))
        for name, matched_row_ids in row_ids_by_statistic.items()
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    row_ids = offsets_to_segment_ids(lines.offsets.to_numpy())[has_word]
    is_first = _is_first_occurrence(
        _factorize(row_ids * len(has_word) + _factorize(lines.values)[has_word])
    )
    return {
        "n_lines": np.bincount(row_ids, minlength=len(texts)),
        "n_dup_lines": np.bincount(row_ids[~is_first], minlength=len(texts)),
    }


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as integer codes, assigned in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return changes(np.maximum.accumulate(codes))
