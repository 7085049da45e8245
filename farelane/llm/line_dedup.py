"""Corpus-level line deduplication for boilerplate such as menus, footers and licence notices.

Only 128-bit line hashes are sorted. They are range-partitioned by hash and document to avoid skew from
very frequent lines, then streamed in order of hash, document and position. The result is a
run-length-encoded bitmap per document, which takes only a few bytes and can be stored and applied to
the texts later.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress, cycle, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.core.arrays import (
    changes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)
from farelane.llm.core.batches import (
    batch_udf,
    byte_strings,
    list_array,
    map_partitions,
    numpy_columns,
    struct_array,
)
from farelane.llm.core.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    document_key,
    materialize,
    join_on_document_key,
    expand_struct,
)

_HASH_COLUMNS = ("high", "low")
_SORT_COLUMNS = (*_HASH_COLUMNS, *DOC_KEY_COLUMNS, "position")
_HASHED_SCHEMA = "n_lines long, lines array<struct<high long, low long, position int>>"
_DECISION_SCHEMA = (
    f"high long, low long, {DOC_KEY_SCHEMA}, position int, is_open boolean"
)


@dataclass(frozen=True)
class LineDedupRules:
    """Criteria for dropping duplicate lines.

    A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. A line is dropped if
    its key has at least ``min_chars`` code points and occurs in at least ``min_documents`` documents.
    With ``keep_first``, the first occurrence in the corpus is retained.
    """

    min_documents: int = 10
    min_chars: int = 1
    keep_first: bool = False

    def __post_init__(self) -> None:
        if self.min_documents < 1:
            raise ValueError("A line occurs in at least one document")


DEFAULT_RULES = LineDedupRules()


def build_keep_bitmaps(
    docs: DataFrame, rules: LineDedupRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per document with its key, ``n_lines``, ``n_dropped`` and ``keep_bitmap`` (see :func:`decode_bitmap`).

    Texts are split on line feeds. A null or empty text counts as one empty line.
    """
    hash_lines_udf = batch_udf(partial(_hash_lines, rules.min_chars), _HASHED_SCHEMA)
    hashed_df = materialize(
        expand_struct(docs.select(*document_key(), "text"), hash_lines_udf("text"))
        .drop("text")
        .distinct()
    )
    dropped_df = _find_lines_to_drop(
        hashed_df.select(*DOC_KEY_COLUMNS, F.inline("lines")).select(*_SORT_COLUMNS),
        rules,
    )
    combined_df = hashed_df.select(*DOC_KEY_COLUMNS, "n_lines").unionByName(
        dropped_df.select(*DOC_KEY_COLUMNS, "position"), allowMissingColumns=True
    )
    per_document_df = combined_df.groupBy(*DOC_KEY_COLUMNS).agg(
        F.max("n_lines").alias("n_lines"), F.collect_list("position").alias("gone")
    )
    return per_document_df.select(
        *DOC_KEY_COLUMNS,
        "n_lines",
        F.size("gone").cast("long").alias("n_dropped"),
        batch_udf(_encode_bitmaps, "binary")("n_lines", "gone").alias("keep_bitmap"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each ``text`` to its retained lines and add the columns from :func:`build_keep_bitmaps`.

    Null texts stay null, texts with every line dropped become empty, and texts without a bitmap are unchanged.
    """
    return join_on_document_key(docs, bitmaps).withColumn(
        "text", batch_udf(_filter_lines, "string")("text", "keep_bitmap")
    )


def drop_common_lines(
    docs: DataFrame, rules: LineDedupRules = DEFAULT_RULES
) -> DataFrame:
    """Remove common lines from ``docs`` by building and applying keep bitmaps."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, rules))


def encode_bitmap(n_lines: int, dropped: Iterable[int]) -> bytes:
    """Encode alternating run lengths of kept and dropped lines as base-128 varints, starting with a kept run."""
    run_lengths, next_position = [], 0
    for position in sorted(dropped):
        if run_lengths and position == next_position:
            run_lengths[-1] += 1
        else:
            run_lengths += [position - next_position, 1]
        next_position = position + 1
    encoded = bytearray()
    for length in [*run_lengths, n_lines - next_position]:
        while length >= 0x80:
            encoded.append(length & 0x7F | 0x80)
            length >>= 7
        encoded.append(length)
    return bytes(encoded)


def decode_bitmap(bitmap: bytes) -> Iterator[bool]:
    """Decode a run-length-encoded bitmap into one boolean per line, true if the line is kept."""
    run_lengths, length, shift = [], 0, 0
    for byte in bitmap:
        length = length | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            run_lengths.append(length)
            length = shift = 0
    return chain.from_iterable(map(repeat, cycle((True, False)), run_lengths))


def _find_lines_to_drop(lines: DataFrame, rules: LineDedupRules) -> DataFrame:
    """Return the lines to drop. Boundary keys may span partitions, so a second pass resolves their first documents."""
    sorted_df = lines.repartitionByRange(
        *_HASH_COLUMNS, *DOC_KEY_COLUMNS
    ).sortWithinPartitions(*_SORT_COLUMNS)
    first_pass_df = materialize(
        map_partitions(
            sorted_df, partial(_classify_sorted_lines, rules, True), _DECISION_SCHEMA
        )
    )
    boundary_df = (
        first_pass_df.filter("is_open")
        .select(*_SORT_COLUMNS)
        .repartition(*_HASH_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    second_pass_df = map_partitions(
        boundary_df, partial(_classify_sorted_lines, rules, False), _DECISION_SCHEMA
    )
    return first_pass_df.filter("NOT is_open").unionByName(second_pass_df)


def _classify_sorted_lines(
    rules: LineDedupRules, open_edges: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the lines to drop from a sorted partition, plus those it cannot resolve alone (``is_open``).

    Lines beyond a key's first ``min_documents`` documents are emitted immediately, so only those first
    documents are buffered while the key may continue into the next batch.
    """
    buffered, at_partition_start = None, True
    for batch in chain(batches, [None]):
        parts = [part for part in (buffered, batch) if part is not None]
        if not parts:
            return
        rows = pa.concat_batches(parts)
        key_offsets = run_offsets(*numpy_columns(rows, *_HASH_COLUMNS))
        key_ids = offsets_to_segment_ids(key_offsets)
        running_document_count = np.cumsum(
            changes(key_ids, *numpy_columns(rows, *DOC_KEY_COLUMNS))
        )
        document_rank = (
            running_document_count - running_document_count[key_offsets[key_ids]] + 1
        )

        should_drop = document_rank[key_offsets[key_ids + 1] - 1] >= rules.min_documents
        if rules.keep_first:
            should_drop[key_offsets[:-1]] = False
        is_head = document_rank <= rules.min_documents
        is_last_key = key_ids == key_ids[-1]
        should_buffer = is_head & is_last_key & (batch is not None)
        is_open = (
            is_head & (is_last_key | ((key_ids == 0) & at_partition_start)) & open_edges
        )
        yield rows.append_column("is_open", pa.array(is_open)).filter(
            (should_drop | is_open) & ~should_buffer
        )
        buffered, at_partition_start = (
            rows.filter(should_buffer),
            at_partition_start and key_ids[-1] == 0,
        )


def _hash_lines(min_chars: int, texts: pa.Array) -> pa.Array:
    line_counts = []
    key_counts = []
    positions = []
    digests = []
    for text in byte_strings(texts):
        keys = [line.strip() for line in text.lower().split(b"\n")]
        # A UTF-8 code point is at most four bytes, so decoding a prefix is enough to check the length.
        eligible_positions = [
            i
            for i, key in enumerate(keys)
            if len(key[: 4 * min_chars].decode(errors="replace")) >= min_chars
        ]
        line_counts.append(len(keys))
        key_counts.append(len(eligible_positions))
        positions += eligible_positions
        digests += [xxhash.xxh3_128_digest(keys[i]) for i in eligible_positions]
    hash_halves = np.frombuffer(b"".join(digests), np.int64)
    lines = struct_array(
        high=hash_halves[::2],
        low=hash_halves[1::2],
        position=np.array(positions, np.int32),
    )
    return struct_array(
        n_lines=np.array(line_counts),
        lines=list_array(lines, lengths_to_offsets(key_counts)),
    )


def _encode_bitmaps(line_counts: pa.Array, dropped: pa.Array) -> pa.Array:
    return pa.array(
        map(encode_bitmap, line_counts.to_pylist(), dropped.to_pylist()), pa.binary()
    )


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    filtered_texts = [
        (
            b"\n".join(compress(text.split(b"\n"), decode_bitmap(bitmap)))
            if text and bitmap
            else text
        )
        for text, bitmap in zip(
            texts.cast(pa.large_binary()).to_pylist(), bitmaps.to_pylist(), strict=True
        )
    ]
    return pa.array(filtered_texts, pa.binary()).view(pa.string())
