"""Run the sort steps of the difference-cover algorithm as distributed sample sorts.

The text is stored in numbered blocks. Each block ranks and deduplicates its records locally, then routes
them to buckets defined by sampled splitters, so even a very frequent prefix is shuffled only once per
block. Each bucket ranks the records it receives and sends the results back to the blocks.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from farelane.llm.core.arrays import lengths_to_offsets, run_offsets
from farelane.llm.core.batches import byte_strings, map_batches, map_groups
from farelane.llm.core.documents import materialize
from farelane.llm.substrings.difference_cover import SortStep, flag_duplicate_ranks

MAX_BUCKETS = 2**15

_SAMPLES_PER_BUCKET = 32
_RANK_BITS = 32
_MESSAGE_SCHEMA = "bucket long, block long, values binary"
_MESSAGE_TYPE = pa.struct(
    {"bucket": pa.int64(), "block": pa.int64(), "values": pa.binary()}
)


def pack_arrays(arrays: Sequence[np.ndarray] | np.ndarray) -> bytes:
    """Serialize and compress equal-length integer arrays. Bytes are grouped by significance, as most are zero."""
    byte_planes = (
        np.ascontiguousarray(arrays, np.int64)
        .reshape(-1)
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    )
    return bytes([len(arrays)]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack_arrays(packed: bytes) -> np.ndarray:
    """Deserialize the output of :func:`pack_arrays` into a 2D array with one row per original array."""
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        8, -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), np.int64).reshape(packed[0], -1)


@dataclass
class ClusterSorter:
    """Distributed sorter for strings stored as packed columns of ``blocks``. ``symbols`` is the total text length.

    Strings are referenced by column name. Each step adds a result column and materializes ``blocks`` again.
    """

    blocks: DataFrame
    symbols: int
    bucket_records: int

    def ranks(self, step: SortStep, *strings: str) -> str:
        return self._sort(step, strings, as_repeats=False)

    def repeats(self, step: SortStep, *strings: str) -> str:
        return self._sort(step, strings, as_repeats=True)

    def _sort(self, step: SortStep, strings: Sequence[str], as_repeats: bool) -> str:
        inputs = self.blocks.select("block", *strings)
        result_column = f"string_{len(self.blocks.columns)}"
        requests = map_batches(
            inputs,
            partial(_route_to_buckets, step, self._splitters(step, inputs)),
            _MESSAGE_SCHEMA,
        )
        responses = map_groups(
            requests, "bucket", partial(_rank_bucket, step, as_repeats), _MESSAGE_SCHEMA
        )
        merge_results = partial(
            _merge_bucket_results, step, strings, as_repeats, result_column
        )
        with_responses = self.blocks.unionByName(responses, allowMissingColumns=True)
        self.blocks = materialize(
            map_groups(
                with_responses,
                "block",
                merge_results,
                f"{self.blocks.schema.toDDL()}, {result_column} binary",
            )
        )
        return result_column

    def _splitters(self, step: SortStep, blocks: DataFrame) -> np.ndarray | None:
        """Sample fewer than ``MAX_BUCKETS`` sorted splitters. They balance the load and never affect the result."""
        n_buckets = min(math.ceil(self.symbols / self.bucket_records), MAX_BUCKETS)
        if n_buckets < 2:
            return None
        sample_batch = partial(
            _sample_records,
            step,
            min(1.0, n_buckets * _SAMPLES_PER_BUCKET / self.symbols),
        )
        block_samples = [
            unpack_arrays(row["values"])
            for row in map_batches(blocks, sample_batch, "values binary").collect()
        ]
        if not block_samples:
            return None
        sample = np.concatenate(block_samples, axis=1)
        return sample[
            :, np.argsort(step.rank(sample))[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]
        ]


def _iter_block_records(
    step: SortStep, batch: pa.RecordBatch
) -> Iterator[tuple[int, np.ndarray]]:
    for block_id, *packed_strings in zip(
        batch["block"].to_pylist(), *map(byte_strings, batch.columns[1:]), strict=True
    ):
        yield block_id, np.array(
            step.records(*(unpack_arrays(packed)[0] for packed in packed_strings))
        )


def _sample_records(
    step: SortStep, fraction: float, batch: pa.RecordBatch
) -> pa.RecordBatch:
    block_samples = [
        records[:, np.random.default_rng(block_id).random(records.shape[1]) < fraction]
        for block_id, records in _iter_block_records(step, batch)
    ]
    return pa.record_batch(
        {
            "values": pa.array(
                [pack_arrays(records) for records in block_samples if records.size],
                pa.binary(),
            )
        }
    )


def _route_to_buckets(
    step: SortStep, splitters: np.ndarray | None, batch: pa.RecordBatch
) -> pa.RecordBatch:
    messages = []
    for block_id, records in _iter_block_records(step, batch):
        with_splitters = (
            records
            if splitters is None
            else np.concatenate([records, splitters], axis=1)
        )
        ranks, splitter_ranks = np.split(step.rank(with_splitters), [records.shape[1]])
        distinct_ranks, first_indices = np.unique(ranks, return_index=True)
        bucket_ids = np.searchsorted(splitter_ranks, distinct_ranks)
        for start, stop in pairwise(run_offsets(bucket_ids)):
            messages.append(
                (
                    bucket_ids[start],
                    block_id,
                    pack_arrays(records[:, first_indices[start:stop]]),
                )
            )
    return _messages_to_batch(messages)


def _rank_bucket(
    step: SortStep, as_repeats: bool, requests: pa.RecordBatch
) -> pa.RecordBatch:
    bucket_id, requests = requests["bucket"][0].as_py(), requests.sort_by("block")
    records_by_block = [
        unpack_arrays(packed) for packed in byte_strings(requests["values"])
    ]
    ranks = step.rank(np.concatenate(records_by_block, axis=1)).astype(np.int64)
    results = (
        flag_duplicate_ranks(ranks) if as_repeats else bucket_id << _RANK_BITS | ranks
    )
    results_by_block = np.split(
        results,
        lengths_to_offsets([records.shape[1] for records in records_by_block])[1:-1],
    )
    return _messages_to_batch(
        [
            (bucket_id, block_id, pack_arrays([values]))
            for block_id, values in zip(
                requests["block"].to_pylist(), results_by_block, strict=True
            )
        ]
    )


def _merge_bucket_results(
    step: SortStep,
    strings: Sequence[str],
    as_repeats: bool,
    result: str,
    rows: pa.RecordBatch,
) -> pa.RecordBatch:
    """Map the bucket responses back to a block's records and append them as the ``result`` column.

    When sorted by bucket, the responses align with the block's sorted distinct records. The block's own
    row has a null bucket, so it sorts last.
    """
    rows = rows.sort_by("bucket")
    block = rows[-1:].drop_columns(["bucket", "values"])
    ((_, records),) = _iter_block_records(step, block.select(["block", *strings]))
    dense_ranks = np.unique(step.rank(records), return_inverse=True)[1]
    bucket_results = [
        unpack_arrays(packed)[0] for packed in byte_strings(rows[:-1]["values"])
    ]
    values = np.concatenate([dense_ranks[:0], *bucket_results])[dense_ranks]
    if as_repeats:
        values = values | flag_duplicate_ranks(dense_ranks)
    return block.append_column(result, pa.array([pack_arrays([values])]))


def _messages_to_batch(messages: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(messages, _MESSAGE_TYPE))
