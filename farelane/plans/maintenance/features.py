"""Schema evolution and backfill for the four feature columns of a stored trip table."""

from pyspark.sql import DataFrame, SparkSession

from farelane.operators.profile import profile
from farelane.plans.trips import with_features
from farelane.schema import FEATURE_COLUMNS, FEATURE_SCHEMA
from farelane.sources.files import dataset_path, read_dataset
from farelane.sources.tables import (
    add_missing_columns,
    read_table,
    register_parquet,
    overwrite_table_rows,
    replace_table,
)
from farelane.workspace import Workspace


def fill_features(spark: SparkSession, table: str) -> None:
    """Add any missing feature columns and backfill the features for every row. The backfill is idempotent."""
    add_missing_columns(spark, table, FEATURE_SCHEMA)
    overwrite_table_rows(with_features(read_table(spark, table)), table)


def add_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips, add the empty feature columns twice to exercise idempotency, and profile the table."""
    table = Workspace.create(spark, "features").table("trips")
    replace_table(read_dataset(spark, data_dir, "trips"), table)
    add_missing_columns(spark, table, FEATURE_SCHEMA)
    add_missing_columns(spark, table, FEATURE_SCHEMA)
    return profile(read_table(spark, table)).drop("infinite_count")


def backfill_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature columns in a working copy of the trip table and return them with ``trip_id``."""
    table = Workspace.create(spark, "backfill").table("trips")
    register_parquet(spark, table, dataset_path(data_dir, "trips"))
    fill_features(spark, table)
    return read_table(spark, table, ["trip_id", *FEATURE_COLUMNS])
