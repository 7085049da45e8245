"""Helpers for starting streaming queries, and idempotent micro-batch sinks."""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from farelane.functions.quoting import quote_table_name
from farelane.functions.values import as_column
from farelane.operators.joins import join_null_safe
from farelane.sources.appends import append_idempotent
from farelane.sources.files import uri_to_literal_path, group_files_by_schema
from farelane.sources.storage import list_names
from farelane.sources.tables import (
    ensure_table,
    partition_columns,
    read_table,
    replace_partitions,
    replace_table,
    table_exists,
)

FILES_PER_BATCH = 10_000

# Partition column for tables with one partition per micro-batch.
MICRO_BATCH_COLUMN = "micro_batch"

BatchHandler = Callable[[DataFrame, int], None]

_SOURCE_FILE_COLUMN = "_landed_file"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory or glob, regardless of modification time.

    Column names are matched to ``schema`` case-insensitively and may use spaces instead of underscores.
    """
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    read_schema = StructType(
        [
            StructField(name, field.dataType)
            for field in schema
            for name in _column_name_variants(field.name)
        ]
    )
    stream = spark.readStream.schema(read_schema).options(**options).parquet(path)
    return stream.select(
        *(_coalesce_name_variants(name).alias(name) for name in schema.names)
    )


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Stream a named dataset from ``data_dir``, using a glob so it can be a single file or a directory."""
    return read_file_stream(spark, f"{data_dir.rstrip('/')}/{{{name}.parquet}}", schema)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def claim(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create a sink table for this stream, or validate that an existing one is consistent with the checkpoint."""
        is_resumed = bool(list_names(spark, self.checkpoint))
        exists = table_exists(spark, table)
        if is_resumed and not exists:
            raise ValueError(
                f"The stream at {self.checkpoint} has run before, but its table {table} is missing"
            )
        if exists and not is_resumed and not read_table(spark, table).isEmpty():
            raise ValueError(
                f"Table {table} holds rows that the stream at {self.checkpoint} did not write"
            )
        if (
            exists
            and partition_by
            and partition_columns(spark, table) != list(partition_by)
        ):
            raise ValueError(
                f"The stream at {self.checkpoint} needs {table} partitioned by {', '.join(partition_by)}"
            )
        ensure_table(spark, table, schema, partition_by)

    def claim_batched(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> None:
        """Like :meth:`claim`, for a table partitioned by micro-batch and written by :func:`write_batch`."""
        self.claim(
            spark,
            table,
            StructType([*schema, StructField(MICRO_BATCH_COLUMN, LongType())]),
            [MICRO_BATCH_COLUMN],
        )

    def append(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Append a micro-batch's rows exactly once. Other jobs may load or rewrite the table between runs."""
        append_idempotent(df, table, f"{self.checkpoint}/receipts/{table}/{batch_id}")

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``handler``. A restart may replay the last one."""
        return (
            self._writer(stream).outputMode(output_mode).foreachBatch(handler).start()
        )

    def for_each_checked_batch(
        self, stream: DataFrame, expected_columns: Sequence[str], handler: BatchHandler
    ) -> StreamingQuery:
        """Like :meth:`for_each_batch` for a projection of a file stream, but fail on files with unexpected columns.

        Spark would otherwise drop those columns silently.
        """

        def validate_and_handle(batch: DataFrame, batch_id: int) -> None:
            # Safe to collect: the file count is bounded by the source's maxFilesPerTrigger.
            files = [
                uri_to_literal_path(row[0])
                for row in batch.select(_SOURCE_FILE_COLUMN).distinct().collect()
                if row[0]
            ]
            _check_columns(batch.sparkSession, files, expected_columns)
            handler(batch.drop(_SOURCE_FILE_COLUMN), batch_id)

        return self.for_each_batch(
            stream.withColumn(_SOURCE_FILE_COLUMN, F.input_file_name()),
            validate_and_handle,
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition. A replay overwrites that partition."""
    replace_partitions(
        df.withColumn(MICRO_BATCH_COLUMN, F.lit(batch_id)),
        table,
        MICRO_BATCH_COLUMN,
        [batch_id],
    )


def read_batches(
    spark: SparkSession, table: str, batch_ids: Sequence[int]
) -> DataFrame:
    """Read the partitions containing the rows :func:`write_batch` wrote for ``batch_ids``, even after compaction."""
    values = [
        row[0].partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {quote_table_name(table)}").collect()
    ]
    partitions = sorted(int(value) for value in values if value.isdigit())
    matched_partitions = {
        partitions[bisect_left(partitions, batch_id)] for batch_id in batch_ids
    }
    return (
        read_table(spark, table)
        .filter(F.col(MICRO_BATCH_COLUMN).isin(matched_partitions))
        .drop(MICRO_BATCH_COLUMN)
    )


def compact_batches(
    spark: SparkSession, table: str, sort_by: Sequence[str] = ()
) -> None:
    """Compact the small partitions written by :func:`write_batch` into one. The table's stream must be stopped.

    The latest partition is kept separate because a restart may replay its micro-batch. A ``sort_by``
    column such as ``message_id`` lets readers skip most of the compacted files.
    """
    df = read_table(spark, table)
    if MICRO_BATCH_COLUMN not in df.columns:
        raise ValueError(f"Table {table} is not kept by micro-batch")
    latest_batch_id = df.agg(F.max(MICRO_BATCH_COLUMN)).first()[0] or 0
    compacted = df.withColumn(
        MICRO_BATCH_COLUMN, F.greatest(MICRO_BATCH_COLUMN, F.lit(latest_batch_id - 1))
    )
    replace_table(
        compacted.orderBy(MICRO_BATCH_COLUMN, *sort_by) if sort_by else compacted,
        table,
        [MICRO_BATCH_COLUMN],
    )


def upsert_rows(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``existing`` with ``updates`` upserted by ``keys``, keeping only the columns of ``updates``."""
    unchanged = join_null_safe(
        existing.select(*updates.columns), updates.select(*keys), keys, "left_anti"
    )
    return unchanged.unionByName(updates)


def _column_name_variants(name: str) -> list[str]:
    return list(dict.fromkeys([name, name.replace("_", " ")]))


def _coalesce_name_variants(name: str) -> Column:
    value, *variants = map(as_column, _column_name_variants(name))
    for variant in variants:
        conflict_error = F.raise_error(f"Several columns would be named {name}")
        value = (
            F.when(variant.isNull(), value)
            .when(value.isNull(), variant)
            .otherwise(conflict_error)
        )
    return value


def _check_columns(
    spark: SparkSession, files: Sequence[str], expected_columns: Sequence[str]
) -> None:
    allowed_names = {
        variant.lower()
        for name in expected_columns
        for variant in _column_name_variants(name)
    }
    for schema, file_group in group_files_by_schema(spark, files) if files else ():
        if unexpected := [
            name for name in schema.names if name.lower() not in allowed_names
        ]:
            raise ValueError(
                f"The stream has no column for {', '.join(unexpected)}, in {file_group[0]} or a file beside it"
            )
