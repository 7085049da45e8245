"""Trip version history (SCD Type 2) with validity intervals for point-in-time queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.changes import DELETE, UPSERT, is_upsert
from farelane.operators.joins import broadcast_if_small, join_lookup
from farelane.operators.ordering import running_total, with_position
from farelane.schema import TRIP_COLUMNS
from farelane.sources.files import read_dataset
from farelane.sources.tables import read_table, replace_table
from farelane.workspace import Workspace, stage

VERSION_COLUMNS = ("trip_id", "version_no", "change_id", "valid_from", "valid_to")


def trip_versions(trips: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one version per loaded trip and per upsert, valid until the trip's next upsert or delete.

    A null ``valid_from`` or ``valid_to`` means unbounded. Changes are numbered using range partitioning and
    joined to the next change on trip ID and position, so a frequently updated trip does not cause skew.
    """
    valid_changes = stage(changes.filter(F.col("op").isin(UPSERT, DELETE)).distinct())
    ordering = {"key": "changed_at", "by": ["trip_id"], "then": ["change_id"]}
    numbered = stage(
        with_position(
            valid_changes.select("trip_id", "change_id", "changed_at", "op"), **ordering
        )
    )
    upsert_counts = running_total(
        numbered, is_upsert().cast("long"), name="upserts", **ordering
    )
    end_times = numbered.selectExpr(
        "trip_id", "row_position - 1 AS row_position", "changed_at AS valid_to"
    )

    first_changes = broadcast_if_small(
        end_times.filter("row_position = -1").drop("row_position")
    )
    initial_versions = trips.join(first_changes, "trip_id", "left").withColumn(
        "version_no", F.lit(1).cast("long")
    )
    changed_ids = stage(
        trips.join(first_changes, "trip_id", "left_semi").select(
            "trip_id", F.lit(1).alias("loaded")
        )
    )
    periods = join_lookup(
        upsert_counts.filter(is_upsert()).join(
            end_times, ["trip_id", "row_position"], "left"
        ),
        changed_ids,
        ["trip_id"],
    )
    periods = periods.select(
        "change_id",
        "valid_to",
        (F.col("upserts") + F.zeroifnull("loaded")).alias("version_no"),
    )
    new_versions = valid_changes.join(periods, "change_id").withColumnRenamed(
        "changed_at", "valid_from"
    )
    return new_versions.unionByName(initial_versions, allowMissingColumns=True).select(
        *VERSION_COLUMNS, *TRIP_COLUMNS
    )


def trips_as_of(spark: SparkSession, history_table: str, as_of: datetime) -> DataFrame:
    """Return the trip snapshot at wall-clock time ``as_of`` from a stored :func:`trip_versions` table."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of_ts)
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
    return (
        read_table(spark, history_table)
        .filter(has_started & not_expired)
        .select("trip_id", *TRIP_COLUMNS)
    )


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every trip version with its validity interval, derived from the corrections."""
    table = Workspace.create(spark, "history").table("trip_history")
    replace_table(
        trip_versions(
            read_dataset(spark, data_dir, "trips"),
            read_dataset(spark, data_dir, "trip_changes"),
        ),
        table,
    )
    return read_table(spark, table)
