"""Write and read a corpus as shards of Simple-8b encoded token ids.

A dataset is a directory containing a Parquet manifest and the shards, whose names sort in document order.
The manifest is written last, so a dataset without one is incomplete.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.core.arrays import group_segments_by_size
from farelane.llm.core.batches import binary_array, map_partitions, slice_batches
from farelane.llm.core.documents import materialize
from farelane.llm.token_files.encoder import load_encoder
from farelane.llm.token_files.shard import ShardReader, open_shard, write_shard
from farelane.operators.ordering import running_total
from farelane.sources.storage import qualify_path, list_names

SHARD_TOKENS = 2**22

_MANIFEST = "manifest"
_SLICE_BYTES = 2**21
_TOKENS_PER_READ = 2**19


@dataclass(frozen=True)
class _EncodedBatch:
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ``doc_id`` order to a new ``folder``.

    A null or empty text is stored as just ``end_id``. Duplicate rows are kept, ties on ``doc_id`` are
    broken by text hash, and null ids sort last. A shard is closed after the document that brings it
    to at least ``shard_tokens`` tokens. Executors write through Arrow filesystems.
    """
    spark = docs.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    order = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    write_fn = partial(
        _write_partition, qualify_path(spark, folder), definition, end_id, shard_tokens
    )
    shards = materialize(
        map_partitions(
            ordered,
            write_fn,
            "shard long, file string, n_documents long, n_tokens long",
        )
    )
    manifest = running_total(shards, F.col("n_tokens"), "shard", "start")
    manifest.withColumn("start", F.col("start") - F.col("n_tokens")).write.parquet(
        f"{folder}/{_MANIFEST}"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard: its number, ``file``, ``n_documents``, ``n_tokens`` and global offset ``start``."""
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = read_manifest(spark, folder).repartitionByRange(n_partitions, "shard")
    read_fn = partial(_read_shards, qualify_path(spark, folder))
    return map_partitions(
        shards, read_fn, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_partition(
    folder: str,
    definition: str,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's shards. Retries are idempotent because they receive the same rows in the same order."""
    partition_id = TaskContext.get().partitionId()
    for index, parts in enumerate(
        _group_into_shards(_encode_batches(definition, end_id, batches), shard_tokens)
    ):
        name = f"tokens-{partition_id:07d}-{index:05d}.s8b"
        lengths = np.concatenate([part.lengths for part in parts])
        ids = np.concatenate([part.ids for part in parts])
        write_shard(
            f"{folder}/{name}",
            pa.concat_arrays([part.doc_ids for part in parts]),
            lengths,
            ids,
        )
        entry = {
            "shard": (partition_id << 24) + index,
            "file": name,
            "n_documents": len(lengths),
            "n_tokens": len(ids),
        }
        yield pa.RecordBatch.from_pylist([entry])


def _encode_batches(
    definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_EncodedBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        ids, offsets = load_encoder(definition).encode(batch["text"])
        # Copy the document ids so that the batch's memory, which also holds the texts, can be freed.
        yield _EncodedBatch(
            pa.concat_arrays([batch["doc_id"]]),
            np.diff(offsets) + 1,
            np.insert(ids, offsets[1:], end_id),
        )


def _group_into_shards(
    encoded_batches: Iterator[_EncodedBatch], shard_tokens: int
) -> Iterator[list[_EncodedBatch]]:
    parts, remaining_capacity = [], shard_tokens
    for batch in encoded_batches:
        while len(batch.ids) >= remaining_capacity:
            n_docs = np.searchsorted(np.cumsum(batch.lengths), remaining_capacity) + 1
            n_tokens = batch.lengths[:n_docs].sum()
            yield [
                *parts,
                _EncodedBatch(
                    batch.doc_ids[:n_docs], batch.lengths[:n_docs], batch.ids[:n_tokens]
                ),
            ]
            batch = _EncodedBatch(
                batch.doc_ids[n_docs:], batch.lengths[n_docs:], batch.ids[n_tokens:]
            )
            parts, remaining_capacity = [], shard_tokens
        if len(batch.ids):
            parts.append(batch)
            remaining_capacity -= len(batch.ids)
    if parts:
        yield parts


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_shard(f"{folder}/{entry['file']}") as file:
            reader = ShardReader(file)
            for start, stop in group_segments_by_size(
                np.diff(reader.token_offsets), _TOKENS_PER_READ
            ):
                offsets = reader.token_offsets[start : stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:stop],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": binary_array(
                            reader.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )
