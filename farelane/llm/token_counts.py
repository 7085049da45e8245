"""Token counts per field or section of a document.

Tokenizing sections separately would change the tokens at their boundaries. Instead, each text is
tokenized once, token character spans are joined to section spans, and an allocation rule assigns
the tokens that cross a boundary. No shuffle is required.
"""

import base64
import re
from collections.abc import Sequence
from enum import Enum
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.values import as_column
from farelane.llm.core.arrays import lengths_to_offsets, offsets_to_segment_ids
from farelane.llm.core.batches import (
    batch_udf,
    list_array,
    decode_strings,
    struct_array,
)
from farelane.llm.core.documents import expand_struct

SENTENCE_END_PATTERN = r"[.!?\n](?:\s+|(?<=\n))"
LINE_END_PATTERN = r"\n"

# Pre-tokenization pattern for byte-level BPE. Consuming whitespace in 512-character chunks gives the
# same matches and prevents very long runs from overflowing the regex engine's stack.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{512})*\s+(?!\S)|\s+"""

_SPAN_FIELDS = "name string, start long, end long"


class AllocationRule(Enum):
    """How to allocate a boundary-crossing token. Counts of spans that partition a text always sum to its total."""

    FIRST = "the part that holds the token's first character"
    LAST = "the part that holds its last character"
    MAJORITY = "the part that holds its middle character, or the later of the two in the middle"
    PROPORTIONAL = "each part, in proportion to the characters that it holds"


def count_span_tokens(
    docs: DataFrame,
    spans: Column,
    ranks_file: str,
    rule: AllocationRule = AllocationRule.MAJORITY,
) -> DataFrame:
    """Add ``n_tokens`` for the whole ``text`` and ``sections`` with the token counts of ``spans``.

    ``spans`` is an array of (name, start, end) in code points, end exclusive; spans may overlap or leave
    gaps. Each section contains its span, clipped to the text, plus ``n_tokens`` (fractional under the
    proportional rule) and ``n_crossing``, the number of tokens only partly inside it. A null start or end
    defaults to that of the text, and null arrays and texts are treated as empty. ``ranks_file`` is a tiktoken
    vocabulary; special token strings are encoded as ordinary text.
    """
    count_udf = batch_udf(
        partial(_count_spans, Path(ranks_file).read_bytes(), rule),
        _build_output_schema(rule),
    )
    return expand_struct(
        docs, count_udf("text", spans.cast(f"array<struct<{_SPAN_FIELDS}>>"))
    )


def count_section_tokens(
    docs: DataFrame,
    ranks_file: str,
    section_end: str = SENTENCE_END_PATTERN,
    rule: AllocationRule = AllocationRule.MAJORITY,
) -> DataFrame:
    """Like :func:`count_span_tokens`, with a section ending after each match of ``section_end``.

    Sections cover the text without overlap and are named by zero-based index. A null or empty text has none.
    """
    count_fn = partial(
        _count_sections, Path(ranks_file).read_bytes(), rule, re.compile(section_end)
    )
    return expand_struct(docs, batch_udf(count_fn, _build_output_schema(rule))("text"))


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    ranks_file: str,
    separator: str = "\n\n",
    rule: AllocationRule = AllocationRule.MAJORITY,
) -> DataFrame:
    """Concatenate string ``fields`` into ``text`` and count tokens per field, excluding separators. Nulls are empty."""
    values = [F.coalesce(as_column(name), F.lit("")) for name in fields]
    spans, start = [], F.lit(0)
    for name, value in zip(fields, values, strict=True):
        spans.append(
            F.struct(
                F.lit(name).alias("name"),
                start.alias("start"),
                (start + F.length(value)).alias("end"),
            )
        )
        start = start + F.length(value) + len(separator)
    docs = df.withColumns(
        {"sections": F.array(*spans), "text": F.concat_ws(separator, *values)}
    )
    return count_span_tokens(docs, F.col("sections"), ranks_file, rule)


def _build_output_schema(rule: AllocationRule) -> str:
    count_type = "double" if rule is AllocationRule.PROPORTIONAL else "long"
    return f"n_tokens long, sections array<struct<{_SPAN_FIELDS}, n_tokens {count_type}, n_crossing long>>"


def _count_sections(
    ranks: bytes, rule: AllocationRule, section_end: re.Pattern, texts: pa.Array
) -> pa.Array:
    ends, counts = [], []
    for text in decode_strings(texts):
        boundaries = sorted(
            {*map(re.Match.end, section_end.finditer(text)), len(text)} - {0}
        )
        ends += boundaries
        counts.append(len(boundaries))
    offsets = lengths_to_offsets(counts)
    ends = np.array(ends, np.int64)
    indices = np.arange(len(ends)) - offsets[offsets_to_segment_ids(offsets)]
    spans = struct_array(
        name=pc.cast(indices, pa.string()),
        start=np.where(indices, np.roll(ends, 1), 0),
        end=ends,
    )
    return _count_spans(ranks, rule, texts, list_array(spans, offsets))


def _count_spans(
    ranks: bytes, rule: AllocationRule, texts: pa.Array, spans: pa.Array
) -> pa.Array:
    """Count tokens per span. Batch-wide offsets let a vectorized binary search match all spans to their tokens."""
    contents = decode_strings(texts)
    token_counts, token_starts, token_ends = _token_spans(ranks, contents)
    text_offsets = lengths_to_offsets([len(content) for content in contents])
    span_offsets = lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    row_ids = offsets_to_segment_ids(span_offsets)
    text_starts = text_offsets[row_ids]
    text_lengths = np.diff(text_offsets)[row_ids]
    names, starts, ends = spans.flatten().flatten()
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, text_lengths)
    ends = np.clip(
        pc.coalesce(ends, pa.array(text_lengths)).to_numpy(), starts, text_lengths
    )

    n_before_start, split_at_start = _allocate_tokens(
        rule, token_starts, token_ends, text_starts + starts
    )
    n_before_end, split_at_end = _allocate_tokens(
        rule, token_starts, token_ends, text_starts + ends
    )
    n_crossing = (split_at_start >= 0).astype(np.int64) + (
        (split_at_end >= 0) & (split_at_end != split_at_start)
    )
    # Round to six decimals to remove floating-point error, which depends on the text's position in the batch.
    allocated = np.round(n_before_end - n_before_start, 6)
    sections = struct_array(
        name=names,
        start=starts,
        end=ends,
        n_tokens=allocated,
        n_crossing=n_crossing * (ends > starts),
    )
    return struct_array(
        n_tokens=token_counts, sections=list_array(sections, span_offsets)
    )


def _allocate_tokens(
    rule: AllocationRule, starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count allocated before each boundary and the index of the token it splits (-1 if none)."""
    n_complete = np.searchsorted(ends, boundaries, "right")
    is_split = n_complete < np.searchsorted(starts, boundaries, "left")
    split_indices = n_complete[is_split]
    fraction_before = (boundaries[is_split] - starts[split_indices]) / (
        ends[split_indices] - starts[split_indices]
    )
    allocated = {
        AllocationRule.FIRST: 1,
        AllocationRule.LAST: 0,
        AllocationRule.MAJORITY: fraction_before > 0.5,
        AllocationRule.PROPORTIONAL: fraction_before,
    }[rule]
    n_before = n_complete.astype(np.result_type(n_complete, allocated))
    n_before[is_split] += allocated
    return n_before, np.where(is_split, n_complete, -1)


def _token_spans(
    ranks: bytes, texts: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text token counts and each token's character span, including partly covered multi-byte characters."""
    encoding, token_sizes = _load_vocabulary(ranks)
    encoded = [encoding.encode_to_numpy(text, disallowed_special=()) for text in texts]
    byte_offsets = lengths_to_offsets(token_sizes[np.concatenate(encoded)])
    utf8_bytes = np.frombuffer("".join(texts).encode(), np.uint8)
    cumulative_chars = np.cumsum(utf8_bytes & 0xC0 != 0x80)
    counts = np.array([len(tokens) for tokens in encoded])
    return (
        counts,
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


@lru_cache(maxsize=1)
def _load_vocabulary(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    vocab = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    token_sizes = np.zeros(max(vocab.values()) + 1, np.int64)
    token_sizes[list(vocab.values())] = [len(token) for token in vocab]
    return (
        tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=vocab, special_tokens={}
        ),
        token_sizes,
    )
