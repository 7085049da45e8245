"""Join fingerprints on their fuzzy keys and verify the Hamming distance of each candidate pair.

This is a blockwise sort-merge self-join. Rows are range-partitioned by key and fingerprint, so a hot
key is spread across tasks. Within each block of sorted rows, rows with the same key are compared
locally. Only keys at a block boundary can continue in another block, so the boundary runs are
self-joined and each pair of runs (a tile) is compared. Each comparison emits a spanning forest instead
of all matching pairs, so a dense cluster of near duplicates yields few edges and stays connected.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.core.arrays import run_offsets
from farelane.llm.core.batches import (
    byte_strings,
    map_batches,
    map_partitions,
    numpy_columns,
    range_partition_and_sort,
)
from farelane.llm.core.documents import materialize
from farelane.llm.simhash.components import star_edges
from farelane.llm.simhash.golay import MAX_DISTANCE, fuzzy_keys

BLOCK_ROWS = 2048

_EDGE_SCHEMA = "node long, parent long"
_BLOCK_SCHEMA = f"edges array<struct<{_EDGE_SCHEMA}>>, ends array<struct<key long, first long, members binary>>"
_BLOCK_BOUNDARIES_TYPE = pa.list_(
    pa.struct({"key": pa.int64(), "first": pa.int64(), "members": pa.binary()})
)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return (``node``, ``parent``) edges between the distinct ``fingerprint`` values.

    The edges have the same connected components as the graph of all pairs within ``max_distance`` bits.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The fuzzy keys find distances from 0 to {MAX_DISTANCE} bits")
    sorted_by_key = range_partition_and_sort(
        map_batches(fingerprints, _explode_fuzzy_keys, "key long, fingerprint long"),
        "key",
        "fingerprint",
    )
    blocks = materialize(
        map_partitions(
            sorted_by_key,
            partial(_compare_blocks, max_distance, block_rows),
            _BLOCK_SCHEMA,
        )
    )

    boundary_runs = blocks.select(F.inline("ends"))
    tiles = boundary_runs.join(
        boundary_runs.toDF("key", "later_first", "later_members"), "key"
    ).filter("first < later_first")
    repartitioned_tiles = tiles.repartition("first", "later_first").select(
        "members", "later_members"
    )
    cross_block_edges = map_batches(
        repartitioned_tiles, partial(_compare_tiles, max_distance), _EDGE_SCHEMA
    )
    return blocks.select(F.inline("edges")).unionByName(cross_block_edges)


def _explode_fuzzy_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    fingerprints = batch["fingerprint"].to_numpy()
    keys, positions = fuzzy_keys(fingerprints)
    return pa.record_batch({"key": keys, "fingerprint": fingerprints[positions]})


def _compare_blocks(
    max_distance: int, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges, boundary_runs = [], []
        for block_start in range(0, batch.num_rows, block_rows):
            keys, fingerprints = numpy_columns(
                batch[block_start : block_start + block_rows], "key", "fingerprint"
            )
            edges.append(_find_close_pairs_by_key(keys, fingerprints, max_distance))
            key_offsets = run_offsets(keys)
            for start, stop in {tuple(key_offsets[:2]), tuple(key_offsets[-2:])}:
                boundary_runs.append(
                    {
                        "key": keys[start],
                        "first": fingerprints[start],
                        "members": fingerprints[start:stop].tobytes(),
                    }
                )
        forest = _build_spanning_forest(edges).to_struct_array()
        yield pa.record_batch(
            {
                "edges": pa.ListArray.from_arrays([0, len(forest)], forest),
                "ends": pa.array([boundary_runs], _BLOCK_BOUNDARIES_TYPE),
            }
        )


def _find_close_pairs_by_key(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all rows that share a key and return a spanning forest of the matches. ``keys`` must be sorted."""
    pairs, rows, offset = [], np.arange(len(keys)), 0
    while len(rows):
        offset += 1
        rows = rows[rows + offset < len(keys)]
        rows = rows[keys[rows] == keys[rows + offset]]
        matched_rows = rows[
            _hamming_distances(fingerprints[rows], fingerprints[rows + offset])
            <= max_distance
        ]
        pairs.append(np.stack([matched_rows, matched_rows + offset]))
    return star_edges(*fingerprints[np.concatenate(pairs, axis=1)])


def _compare_tiles(max_distance: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    edges = []
    for tile_buffers in zip(*map(byte_strings, batch.columns), strict=True):
        left, right = (np.frombuffer(buffer, np.int64) for buffer in tile_buffers)
        left_indices, right_indices = np.nonzero(
            _hamming_distances(left[:, None], right) <= max_distance
        )
        edges.append(star_edges(left[left_indices], right[right_indices]))
    return _build_spanning_forest(edges)


def _build_spanning_forest(
    edges: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    return pa.record_batch(
        list(star_edges(*np.concatenate(edges, axis=1))), ["node", "parent"]
    )


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
