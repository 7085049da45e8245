"""Helpers for running vectorised Python on executors over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import farelane
from farelane.llm.core.arrays import group_segments_by_size, lengths_to_offsets
from farelane.sources.storage import write_bytes
from farelane.workspace import scratch_path

SLICE_BYTES = 2**19

_LIBRARY_ARCHIVE_NAME = "farelane-library.zip"
_ELEMENT_BYTES = 4


def batch_udf(
    func: Callable[..., pa.Array], schema: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to input slices of about ``slice_bytes`` each."""
    distribute_library(SparkSession.active())

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for start, stop in group_segments_by_size(
                _estimate_row_sizes(columns), slice_bytes
            ):
                yield func(*(column[start:stop] for column in columns))

    return F.arrow_udf(apply, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to an iterator over each partition's non-empty record batches."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(batch for batch in batches if batch.num_rows), schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices of about ``slice_bytes`` each. It may return any number of rows."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, slice_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group as a single batch. The caller must bound the group size."""
    distribute_library(df.sparkSession)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(func(group.combine_chunks().to_batches()[0])), schema
    )


def range_partition_and_sort(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Range-partition and sort within partitions. Later columns split skewed values of the first column."""
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``slice_bytes`` of variable-length data, or a single oversized row."""
    for batch in batches:
        for start, stop in group_segments_by_size(
            _estimate_row_sizes(batch.columns), slice_bytes
        ):
            yield batch[start:stop]


def byte_strings(texts: pa.Array) -> list[bytes]:
    """Convert each text to bytes, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode each text as UTF-8, treating null as empty and replacing invalid bytes with U+FFFD."""
    return [content.decode(errors="replace") for content in byte_strings(texts)]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating null as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = binary_texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to executors via shared storage so they can import it without installing it."""
    package_dir = Path(farelane.__file__).parent
    if not package_dir.is_dir() or any(
        path.endswith(_LIBRARY_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = f"{scratch_path(spark, 'code')}/{_LIBRARY_ARCHIVE_NAME}"
    write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _estimate_row_sizes(columns: Sequence[pa.Array]) -> np.ndarray:
    """Recursively estimate bytes per row for string, binary and list values. Other types are negligible."""
    sizes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            cumulative_sizes = lengths_to_offsets(
                _estimate_row_sizes([column.flatten()]) + _ELEMENT_BYTES
            )
            sizes += np.diff(
                cumulative_sizes[
                    lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
                ]
            )
        elif pa.types.is_struct(column.type):
            sizes += _estimate_row_sizes(column.flatten())
    return sizes
