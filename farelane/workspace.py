"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Every executor can read that folder, so intermediate results outlive the executors that made them.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from farelane.functions.quoting import quote_string_literal

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory, which must be configured unless running in local mode."""
    scratch_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="farelane-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{_unique_name(purpose)}"


def pin(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage with a reliable checkpoint.

    Adaptive query execution coalesces a small result into one partition. An explicit ``coalesce(1)``
    exposes that partitioning to the planner, which avoids downstream shuffles.
    """
    get_scratch_root(df.sparkSession)
    checkpointed = df.checkpoint()
    return (
        checkpointed.coalesce(1)
        if checkpointed.rdd.getNumPartitions() == 1
        else checkpointed
    )


def materialize_and_aggregate(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and return it along with the value of ``agg_expr`` evaluated over it."""
    checkpointed = pin(df)
    return checkpointed, checkpointed.agg(agg_expr).collect()[0][0]


def stage(df: DataFrame) -> DataFrame:
    """Materialize a large result as Parquet so later reads benefit from column pruning."""
    path = scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` inside a ``with`` block. This preserves lineage and leaves no files, which suits micro-batches."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@dataclass(frozen=True)
class Workspace:
    """A dedicated catalog database and directory for the tables and files of one run."""

    database: str
    folder: str

    @classmethod
    def create(cls, spark: SparkSession, purpose: str) -> "Workspace":
        database = _unique_name(purpose)
        folder = f"{get_scratch_root(spark)}/{database}"
        spark.sql(f"CREATE DATABASE {database} LOCATION {quote_string_literal(folder)}")
        return cls(database, folder)

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def _unique_name(purpose: str) -> str:
    return f"farelane_{purpose}_{uuid.uuid4().hex[:12]}"
