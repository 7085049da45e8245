"""Exact substring deduplication with suffix arrays.

The corpus is first split into groups of pieces that can be sorted independently. Each group is then
suffix-sorted with the difference-cover algorithm. Groups that fit in a single task are sorted locally.
Larger groups, such as a passage that appears in a third of all documents, use a distributed sort.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.core.arrays import (
    changes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from farelane.llm.core.batches import (
    batch_udf,
    binary_array,
    byte_strings,
    flatten_bytes,
    list_array,
    map_batches,
    map_groups,
    numpy_columns,
    range_partition_and_sort,
    struct_array,
)
from farelane.llm.core.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    collect_sorted_structs,
    materialize,
    join_on_document_key,
    expand_struct,
)
from farelane.llm.substrings.candidates import (
    MIN_LENGTH,
    PIECE_SCHEMA,
    find_candidate_pieces,
)
from farelane.llm.substrings.cluster_sort import (
    ClusterSorter,
    pack_arrays,
    unpack_arrays,
)
from farelane.llm.substrings.difference_cover import TaskSorter, find_repeated_prefixes
from farelane.operators.joins import join_lookup
from farelane.operators.ordering import running_total

MIN_REPEAT_BYTES = 100
TASK_BYTES = 2**18

_TEXT_SORT_COLUMNS = (*DOC_KEY_COLUMNS, "start")
_SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start long, end long"
_BLOCK_SCHEMA = "block long, text binary, wanted binary, places binary"
_REMOVAL_SCHEMA = "kept_bytes binary, removed array<struct<start long, end long>>"


def drop_repeated_substrings(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Substrings may
    overlap, never span documents, and are matched against the original input.

    Adds the original ``n_bytes``, the maximal ``removed`` byte ranges and the remaining ``kept_bytes`` to each
    row. ``text`` is replaced with the decoded ``kept_bytes``, using U+FFFD where a removal splits a character.
    Null text is treated as empty and stays null. Duplicate rows count as one document and are not deduplicated
    against each other. ``task_bytes`` is the maximum size of a group sorted in a single task.
    """
    spans = (
        find_repeated_spans(docs, length, task_bytes)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_sorted_structs(["start", "end"]).alias("removed"))
    )
    cleaned_docs = expand_struct(
        join_on_document_key(docs, spans),
        batch_udf(_remove_spans, _REMOVAL_SCHEMA)("text", "removed"),
    )
    cleaned_text = F.when(
        F.col("text").isNotNull(), F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
    return cleaned_docs.withColumns(
        {
            "n_bytes": F.zeroifnull(F.octet_length("text")).cast("long"),
            "text": cleaned_text,
        }
    )


def find_repeated_spans(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Return the byte ranges ``[start, end)`` covering the repeated substrings, by document key. Ranges may overlap."""
    if length < MIN_LENGTH:
        raise ValueError(f"A repeated string has at least {MIN_LENGTH} bytes")
    pieces = _mark_duplicate_pieces(materialize(find_candidate_pieces(docs, length)))
    distinct_pieces = pieces.filter(F.col("piece").isNotNull())
    duplicate_spans = pieces.filter(F.col("piece").isNull()).select(
        *DOC_KEY_COLUMNS, "start", (F.col("start") + F.col("size")).alias("end")
    )

    group_sizes = materialize(
        distinct_pieces.groupBy("group").agg(F.sum("size").alias("size"))
    )
    is_large = F.col("size") > task_bytes
    byte_totals = dict(group_sizes.groupBy(is_large).agg(F.sum("size")).collect())
    large_groups = group_sizes.filter(is_large).select("group")
    small_group_pieces, large_group_pieces = (
        join_lookup(distinct_pieces, large_groups, ["group"], how)
        for how in ("left_anti", "left_semi")
    )
    spans = _sort_in_tasks(
        small_group_pieces, byte_totals.get(False, 0), length, task_bytes
    ).unionByName(duplicate_spans)
    return (
        spans.unionByName(
            _sort_across_cluster(
                large_group_pieces, byte_totals[True], length, task_bytes
            )
        )
        if True in byte_totals
        else spans
    )


def _mark_duplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Add each piece's ``size`` and set duplicates of an earlier piece to null, so they are not sorted again."""
    sorted_by_hash = range_partition_and_sort(
        pieces.withColumn("content", F.xxhash64("piece")),
        "content",
        *_TEXT_SORT_COLUMNS,
    ).drop("content")
    return materialize(
        map_batches(
            sorted_by_hash, _clear_duplicate_pieces, f"{PIECE_SCHEMA}, size int"
        )
    )


def _sort_in_tasks(
    pieces: DataFrame, total_bytes: int, length: int, task_bytes: int
) -> DataFrame:
    """Find repeated spans in small groups, using one suffix array per hash bin. Bins average half of ``task_bytes``."""
    n_bins = max(1, math.ceil(2 * total_bytes / task_bytes))
    binned_pieces = pieces.select(
        *_TEXT_SORT_COLUMNS,
        "piece",
        F.pmod(F.xxhash64("group"), F.lit(n_bins)).alias("bin"),
    )
    return map_groups(binned_pieces, "bin", partial(_sort_bin, length), _SPAN_SCHEMA)


def _sort_across_cluster(
    pieces: DataFrame, total_bytes: int, length: int, task_bytes: int
) -> DataFrame:
    """Find repeated spans in large groups using a distributed suffix sort.

    Blocks contain whole pieces, so no candidate window crosses a block boundary. Block ids preserve text order.
    """
    with_offsets = running_total(
        materialize(pieces), F.col("size"), "doc", "end", then=["digest", "start"]
    )
    with_block_ids = with_offsets.select(
        *_TEXT_SORT_COLUMNS,
        "piece",
        F.expr(f"end DIV {math.ceil(task_bytes / 4):d}").alias("block"),
    )
    blocks = materialize(
        map_groups(with_block_ids, "block", partial(_pack_block, length), _BLOCK_SCHEMA)
    )
    sorter = ClusterSorter(blocks, total_bytes, bucket_records=task_bytes)
    repeats_column = find_repeated_prefixes(sorter, "text", "wanted", length)
    return map_batches(
        sorter.blocks.select("places", repeats_column),
        partial(_extract_block_spans, length),
        _SPAN_SCHEMA,
    )


def _clear_duplicate_pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
    pieces = batch["piece"]
    is_duplicate = np.append(False, pc.equal(pieces[1:], pieces[:-1]))
    masked_pieces = pieces.take(pa.array(np.arange(len(pieces)), mask=is_duplicate))
    return (
        batch.drop_columns("piece")
        .append_column("piece", masked_pieces)
        .append_column("size", pc.binary_length(pieces))
    )


def _sort_bin(length: int, pieces: pa.RecordBatch) -> pa.RecordBatch:
    text, is_window_start, piece_metadata = _concatenate_pieces(pieces, length)
    return _covered_spans(
        piece_metadata,
        find_repeated_prefixes(TaskSorter(), text, is_window_start, length),
        length,
    )


def _pack_block(length: int, pieces: pa.RecordBatch) -> pa.RecordBatch:
    text, is_window_start, piece_metadata = _concatenate_pieces(pieces, length)
    packed_columns = {
        "text": [pack_arrays([text])],
        "wanted": [pack_arrays([is_window_start])],
        "places": [pack_arrays(piece_metadata)],
    }
    return pa.record_batch({"block": pieces["block"][:1], **packed_columns})


def _extract_block_spans(length: int, blocks: pa.RecordBatch) -> pa.RecordBatch:
    packed_blocks = zip(*map(byte_strings, blocks.columns), strict=True)
    spans = [
        _covered_spans(
            unpack_arrays(piece_metadata), unpack_arrays(repeat_flags)[0] > 0, length
        )
        for piece_metadata, repeat_flags in packed_blocks
    ]
    return pa.concat_batches(spans)


def _concatenate_pieces(
    pieces: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated text, a mask of positions where a full window starts, and per-piece metadata.

    The metadata holds each piece's document key, start offset and window count.
    """
    pieces = pieces.sort_by([(name, "ascending") for name in _TEXT_SORT_COLUMNS])
    text, offsets = flatten_bytes(pieces["piece"])
    window_counts = np.diff(offsets) - length + 1
    is_window_start = np.zeros(len(text), bool)
    is_window_start[concat_ranges(offsets[:-1], window_counts)] = True
    return (
        text,
        is_window_start,
        np.stack([*numpy_columns(pieces, *_TEXT_SORT_COLUMNS), window_counts]),
    )


def _covered_spans(
    piece_metadata: np.ndarray, repeat_flags: np.ndarray, length: int
) -> pa.RecordBatch:
    """Return the document byte range covered by each run of repeated windows."""
    doc_ids, digests, piece_starts, window_counts = piece_metadata
    offsets = lengths_to_offsets(window_counts)
    window_to_piece = offsets_to_segment_ids(offsets)
    boundaries = run_offsets(window_to_piece, repeat_flags)
    run_starts = boundaries[:-1][repeat_flags[boundaries[:-1]]]
    run_stops = boundaries[1:][repeat_flags[boundaries[:-1]]]
    piece_indices = window_to_piece[run_starts]
    shifts = piece_starts[piece_indices] - offsets[piece_indices]
    return pa.record_batch(
        [
            doc_ids[piece_indices],
            digests[piece_indices],
            shifts + run_starts,
            shifts + run_stops + length - 1,
        ],
        [*DOC_KEY_COLUMNS, "start", "end"],
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge adjacent or overlapping spans and remove them from each text. Each text's spans must be sorted."""
    content, offsets = flatten_bytes(texts)
    rows = offsets_to_segment_ids(
        lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    starts, ends = (
        offsets[rows] + field.to_numpy() for field in spans.flatten().flatten()
    )
    ends = np.maximum.accumulate(ends)
    is_span_start = changes(rows) | (starts > np.roll(ends, 1))
    rows, starts, ends = (
        rows[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )

    segment_lengths = np.diff(
        np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(content)]])
    )
    kept_bytes = content[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    return struct_array(
        kept_bytes=binary_array(
            kept_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
        removed=list_array(
            struct_array(start=starts - offsets[rows], end=ends - offsets[rows]),
            span_offsets,
        ),
    )
