"""Shared test helpers: data directories, synthetic trips and comparisons with DuckDB."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path
from threading import Event, Thread

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelane.schema import KEYED_TRIP_SCHEMA, RAW_TRIP_SCHEMA, STANDARD_COLUMN_NAMES

DATASETS = (
    "trips",
    "raw_trips",
    "deliveries",
    "legacy_trips",
    "trip_changes",
    "trip_messages",
    "zones",
    "night_trips",
)
DELIVERY_SCHEMA = "file_id long, file_month date, delivered_at timestamp_ntz"

NAN, INF = float("nan"), float("inf")


def data_folder(name: str) -> str:
    """Return the path to a test data directory, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_trip(
    pickup: str | None = "2023-01-02 10:00", minutes: float = 10, **values
) -> dict:
    """Build a synthetic trip record with valid defaults, overridden by ``values``."""
    pickup_time = datetime.fromisoformat(pickup) if pickup else None
    return {
        "vendor_id": 1,
        "pickup_datetime": pickup_time,
        "dropoff_datetime": pickup_time and pickup_time + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "rate_code_id": 1,
        "store_and_fwd_flag": "N",
        "pickup_location_id": 1,
        "dropoff_location_id": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 0.0,
        "total_amount": 10.0,
    } | values


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_trips_df(spark: SparkSession, trips: list[dict]) -> DataFrame:
    """Create a DataFrame with the trip table schema. ``trip_id`` defaults to the 1-based row number."""
    return make_df(
        spark,
        [{"trip_id": trip_id} | row for trip_id, row in enumerate(trips, start=1)],
        KEYED_TRIP_SCHEMA,
    )


def to_raw_rows(trips: list[dict]) -> list[dict]:
    """Rename trip fields to their raw source column names. ``file_id`` defaults to 1."""
    raw_names = {name: raw_name for raw_name, name in STANDARD_COLUMN_NAMES.items()}
    return [
        {"file_id": 1}
        | {raw_names.get(name, name): value for name, value in row.items()}
        for row in trips
    ]


def make_raw_df(spark: SparkSession, trips: list[dict]) -> DataFrame:
    """Create a DataFrame of trips with the raw source schema."""
    return make_df(spark, to_raw_rows(trips), RAW_TRIP_SCHEMA)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect the sorted values of one column, nulls last."""
    return [value for (value,) in collect_sorted_rows(df, column)]


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark runtime configuration, restoring it on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output, which shows the final plan once ``df`` has been executed."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the final physical plan of each query and write in the block."""

    def get_recent_executions(count: int) -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(count)
        )
        return [executions.apply(index) for index in range(executions.size())]

    plans = []
    baseline_id = max(
        (execution.executionId() for execution in get_recent_executions(1)), default=-1
    )
    yield plans
    new_executions = get_recent_executions(
        get_recent_executions(1)[0].executionId() - baseline_id
    )
    plans += [
        execution.physicalPlanDescription()
        for execution in new_executions
        if execution.executionId() > baseline_id
    ]


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total size in bytes of the shuffle files it writes to Spark's local directories."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def poll_file_sizes() -> None:
        is_last_poll = False
        while not is_last_poll:
            is_last_poll = job_done.wait(0.02)
            for path in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    file_sizes[path] = path.stat().st_size

    # Poll in the background because Spark may delete shuffle files before the job finishes.
    existing_files = list_shuffle_files()
    file_sizes = {}
    job_done = Event()
    poller = Thread(target=poll_file_sizes)
    poller.start()
    try:
        job()
    finally:
        job_done.set()
        poller.join()
    return sum(file_sizes.values())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    """Return the result of :func:`run_sql` as a pandas DataFrame."""
    return run_sql(sql, data_dir).to_pandas()


def without_outliers(trips: pd.DataFrame, column: str) -> pd.DataFrame:
    """Apply one pass of IQR outlier filtering in pandas, keeping values within 2 * IQR of the Q1-Q3 midpoint."""
    q1, q3 = trips[column].quantile([0.25, 0.75])
    return trips[(trips[column] - (q1 + q3) / 2).abs() <= 2 * (q3 - q1) + 1e-9]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order.

    Null is distinct from NaN, and floating-point values are compared with a tolerance of 1e-9.
    """
    actual, expected = result_df.toArrow(), run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [str(dtype) for dtype in actual.schema.types] == [
        str(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert pc.is_null(actual_col).equals(
            pc.is_null(expected_col)
        ), f"nulls differ in {field.name}"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            np.testing.assert_array_equal(
                actual_col.to_numpy(), expected_col.to_numpy(), err_msg=field.name
            )
