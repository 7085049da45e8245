"""Split a corpus into groups of candidate pieces for suffix sorting, without missing any duplicate substring.

A window is the substring of ``length`` bytes at a given position. Each window has an anchor: the hash of
a shorter substring (a minimizer) selected only by the window's content, as in winnowing. Equal windows
have equal anchors, which has two consequences. First, a window whose anchor occurs only once is unique
and does not need to be sorted. Second, assigning each anchor to a group puts equal windows in the same
group, so groups can be sorted independently. An anchor's group is a region of one document containing
it, so adjacent anchors usually share a group and pieces stay long.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.core.arrays import changes, mix64, offsets_to_segment_ids, run_offsets
from farelane.llm.core.batches import (
    byte_strings,
    flatten_bytes,
    map_batches,
    numpy_columns,
)
from farelane.llm.core.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    document_key,
    collect_sorted_structs,
    materialize,
    join_on_document_key,
)

MIN_LENGTH = 12
PIECE_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, group long, piece binary"

_WORD_BYTES = 8
_REGION_BITS = 10
_PIECE_BITS = 15
_POSITION_MASK = 2**32 - 1

# Window runs dominate the row count, so ``[start, stop)`` is packed into one ``span``, with start in the high bits.
_RUN_SCHEMA = f"{DOC_KEY_SCHEMA}, span long, group long"


def find_candidate_pieces(docs: DataFrame, length: int) -> DataFrame:
    """Return each candidate ``piece`` of text with its document key, ``start`` byte offset and ``group``.

    Every duplicated window is fully contained in exactly one piece, and equal windows are in the same group.
    """
    texts = docs.select("doc_id", "text")
    compute_anchors = partial(_anchor_windows, length)
    anchor_runs = map_batches(
        texts.select(*document_key(), "text"),
        compute_anchors,
        _RUN_SCHEMA,
        slice_bytes=2**17,
    )
    sorted_by_anchor = anchor_runs.repartitionByRange(
        "group", "doc", "span"
    ).sortWithinPartitions("group")
    shared_runs = map_batches(sorted_by_anchor, _group_shared_anchors, _RUN_SCHEMA)
    # Sorting on one integer is much faster than on three. Hash collisions between documents only shorten the pieces.
    sort_key = F.shiftleft(F.xxhash64(*DOC_KEY_COLUMNS), 32) + F.shiftright("span", 32)
    merged_runs = map_batches(
        shared_runs.repartition(*DOC_KEY_COLUMNS).sortWithinPartitions(sort_key),
        _merge_adjacent_runs,
        _RUN_SCHEMA,
    )
    runs_by_doc = materialize(
        merged_runs.groupBy(*DOC_KEY_COLUMNS).agg(
            collect_sorted_structs(["span", "group"]).alias("runs")
        )
    )
    texts_with_runs = join_on_document_key(
        texts, runs_by_doc, "inner", once=True
    ).select(*document_key(), "text", "runs")
    return map_batches(texts_with_runs, partial(_extract_pieces, length), PIECE_SCHEMA)


def _anchor_windows(length: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per run of windows ``[start, stop)`` sharing a minimizer, with the anchor as its initial group."""
    content, offsets = flatten_bytes(batch["text"])
    padded = np.pad(content, (0, length + _WORD_BYTES))
    words = np.ndarray(len(content) + length, "<u8", padded, strides=1)
    n_anchor_words = length * 2 // 3 // _WORD_BYTES
    priorities = words * np.uint64(0x9E3779B97F4A7C15) >> 32 << 32 | np.arange(
        len(words), dtype=np.uint64
    )
    minimizers = _sliding_minimum(
        priorities, length - n_anchor_words * _WORD_BYTES + 1
    )[: len(content) + 1]

    is_boundary = changes(minimizers)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = offsets_to_segment_ids(np.searchsorted(boundaries, offsets))
    stops = np.minimum(boundaries[1:], offsets[rows + 1] - length + 1)
    valid_indices = np.flatnonzero(stops > boundaries[:-1])
    rows = rows[valid_indices]
    starts = boundaries[valid_indices]
    stops = stops[valid_indices]

    positions = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
    anchors = np.zeros(len(starts), np.uint64)
    for word_index in range(n_anchor_words):
        anchors = mix64(anchors + words[word_index * _WORD_BYTES :][positions])
    return _build_run_batch(
        batch,
        rows,
        starts - offsets[rows],
        stops - offsets[rows],
        anchors.view(np.int64),
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _group_shared_anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep anchors that occur more than once and use the smallest id of a region containing each as its group.

    An anchor at a batch boundary may continue in another batch, so it is always kept and used as its own
    group id. That id is consistent across batches, which lets multiple tasks process a hot anchor.
    """
    (anchors, digests), (starts, stops) = numpy_columns(
        batch, "group", "digest"
    ), _unpack_spans(batch["span"])
    anchor_offsets = run_offsets(anchors)
    groups = np.minimum.reduceat(
        digests >> 24 << 24 | starts >> _REGION_BITS, anchor_offsets[:-1]
    )
    is_shared = np.diff(anchor_offsets) > 1
    groups[[0, -1]], is_shared[[0, -1]] = anchors[[0, -1]], True
    anchor_indices = offsets_to_segment_ids(anchor_offsets)
    rows = np.flatnonzero(is_shared[anchor_indices])
    return _build_run_batch(
        batch, rows, starts[rows], stops[rows], groups[anchor_indices[rows]]
    )


def _merge_adjacent_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    groups, (starts, stops) = batch["group"].to_numpy(), _unpack_spans(batch["span"])
    is_run_start = changes(
        *numpy_columns(batch, *DOC_KEY_COLUMNS), groups, starts >> _PIECE_BITS
    )
    is_run_start[1:] |= starts[1:] > stops[:-1]
    rows = np.flatnonzero(is_run_start)
    return _build_run_batch(
        batch, rows, starts[rows], np.maximum.reduceat(stops, rows), groups[rows]
    )


def _extract_pieces(length: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = batch["runs"].value_parent_indices().to_numpy()
    runs = batch["runs"].flatten()
    groups, (starts, stops) = runs.field("group").to_numpy(), _unpack_spans(
        runs.field("span")
    )
    # Runs from duplicate input rows can overlap, so trim each one against the previous run.
    starts = np.where(changes(rows), starts, np.maximum(starts, np.roll(stops, 1)))
    rows, groups, starts, stops = (
        values[starts < stops] for values in (rows, groups, starts, stops)
    )
    texts = byte_strings(batch["text"])
    piece_ranges = zip(rows.tolist(), starts.tolist(), stops.tolist(), strict=True)
    pieces = pa.array(
        [texts[row][start : stop + length - 1] for row, start, stop in piece_ranges],
        pa.binary(),
    )
    return pa.record_batch(
        _take_document_keys(batch, rows)
        | {"start": starts.astype(np.int32), "group": groups, "piece": pieces}
    )


def _build_run_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    groups: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        _take_document_keys(batch, rows)
        | {"span": starts << 32 | stops, "group": groups}
    )


def _take_document_keys(
    batch: pa.RecordBatch, rows: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: batch[name].to_numpy()[rows] for name in DOC_KEY_COLUMNS}


def _unpack_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    packed = spans.to_numpy()
    return packed >> 32, packed & _POSITION_MASK
