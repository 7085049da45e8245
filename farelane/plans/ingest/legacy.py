"""Ingestion of legacy files with string timestamps and values that may not conform to the trip schema."""

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.functions.times import is_blank, to_datetime, try_to_datetime
from farelane.operators.conform import conform_to_schema, first_invalid_column
from farelane.plans.ingest.load import with_table_columns
from farelane.plans.trips import standardize_column_names
from farelane.schema import TRIP_COLUMNS, TRIP_SCHEMA
from farelane.sources.appends import append_idempotent
from farelane.sources.catalog import table_root
from farelane.sources.files import read_dataset
from farelane.sources.tables import (
    ensure_table,
    read_table,
    set_table_property,
    get_table_property,
)
from farelane.workspace import Workspace

_PENDING_LOAD_PROPERTY = "farelane.unfinished_load"


def load_with_quarantine(
    raw_trips: DataFrame,
    table: str,
    quarantine: str,
    keep: Sequence[str] = (),
    ignore: Sequence[str] = (),
) -> None:
    """Append valid rows to the trip table and invalid rows to a quarantine table.

    Rejected rows keep their original column names and values, and ``rejected_for`` names the first invalid
    trip column. Both tables are created if absent; the trip table also includes the ``keep`` columns.
    If the job fails between the two appends, rerunning it on the same files completes the load.
    """
    spark = raw_trips.sparkSession
    renamed = standardize_column_names(raw_trips)
    flagged = renamed.withColumn(
        "rejected_for", first_invalid_column(renamed, TRIP_SCHEMA)
    )
    valid = conform_to_schema(
        flagged.filter("rejected_for IS NULL").drop("rejected_for", *ignore),
        TRIP_SCHEMA,
        keep,
    )
    rejected = flagged.filter("rejected_for IS NOT NULL").toDF(
        *raw_trips.columns, "rejected_for"
    )
    ensure_table(
        spark,
        table,
        StructType([*(renamed.schema[name] for name in keep), *TRIP_SCHEMA]),
    )
    ensure_table(spark, quarantine, rejected.schema)
    if set(rejected.dtypes) - set(read_table(spark, quarantine).dtypes):
        raise ValueError(
            f"Table {quarantine} holds rows of another layout and could not keep these unchanged"
        )
    marker_dir = _resolve_commit_marker_dir(raw_trips, table, quarantine)
    append_idempotent(rejected, quarantine, f"{marker_dir}/rejected")
    append_idempotent(
        with_table_columns(valid, read_table(spark, table)),
        table,
        f"{marker_dir}/fitting",
    )
    set_table_property(spark, quarantine, _PENDING_LOAD_PROPERTY, "")


def parse_times(
    raw_trips: DataFrame, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Parse pickup and dropoff timestamp strings and flag each as ``ok``, ``missing`` or ``malformed``.

    In strict mode, a malformed timestamp fails the job instead.
    """
    parse = to_datetime if strict else try_to_datetime
    columns = []
    for event in ("pickup", "dropoff"):
        time_col = f"{event}_datetime"
        status = (
            F.when(parse(time_col).isNotNull(), "ok")
            .when(is_blank(time_col), "missing")
            .otherwise("malformed")
        )
        columns += [parse(time_col).alias(time_col), status.alias(f"{event}_status")]
    return standardize_column_names(raw_trips).select(*keep, *columns)


def ingest_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the legacy trips and return every record with its loaded values or rejection reason."""
    workspace = Workspace.create(spark, "legacy")
    table = workspace.table("trips")
    quarantine = workspace.table("quarantine")
    legacy_trips = read_dataset(spark, data_dir, "legacy_trips")
    load_with_quarantine(
        legacy_trips, table, quarantine, keep=["record_no"], ignore=["driver_note"]
    )
    rejected = read_table(spark, quarantine, ["record_no", "rejected_for"])
    records = read_table(spark, table).unionByName(rejected, allowMissingColumns=True)
    return records.select("record_no", "rejected_for", *TRIP_COLUMNS)


def parse_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the legacy trip timestamps, distinguishing missing values from malformed ones."""
    return parse_times(
        read_dataset(spark, data_dir, "legacy_trips"), keep=["record_no"]
    )


def _resolve_commit_marker_dir(
    raw_trips: DataFrame, table: str, quarantine: str
) -> str:
    """Return the commit marker directory for this load.

    Reuses the ID of a pending load with the same input and target table. Otherwise, generates a new
    load ID and stores it as a property of the quarantine table.
    """
    spark = raw_trips.sparkSession
    fingerprint = hashlib.sha256(
        repr(
            [table, sorted(raw_trips.inputFiles()) or raw_trips.semanticHash()]
        ).encode()
    ).hexdigest()
    load_id = get_table_property(spark, quarantine, _PENDING_LOAD_PROPERTY) or ""
    if not load_id.startswith(fingerprint):
        load_id = f"{fingerprint}-{uuid.uuid4().hex}"
        set_table_property(spark, quarantine, _PENDING_LOAD_PROPERTY, load_id)
    return f"{table_root(spark, quarantine, 'receipts')}/{load_id}"
