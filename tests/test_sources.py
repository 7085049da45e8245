"""Tests for file, catalog table and SQL database sources, and for source selection."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from farelane.functions.quoting import quote_table_name
from farelane.schema import FEATURE_COLUMNS, FEATURE_SCHEMA
from farelane.sources import appends
from farelane.sources.files import read_csv, read_parquet, write_csv
from farelane.sources.storage import move
from farelane.sources.tables import (
    BucketSpec,
    add_missing_columns,
    append_table,
    ensure_table,
    read_table,
    replace_partitions,
    replace_table,
    list_superseded_folders,
)
from farelane.workspace import get_scratch_root
from tests.support import INF, make_df, collect_sorted_rows, collect_sorted_values


def make_failing_df(spark):
    """Return a DataFrame that raises an error in one of its four partitions when evaluated."""
    return spark.range(0, 4, 1, 4).selectExpr(
        "IF(id = 3, raise_error('broken'), id) AS id"
    )


def test_scratch_root_uses_session_checkpoint_dir(spark, workspace):
    assert (
        get_scratch_root(spark)
        == spark.conf.get("spark.checkpoint.dir")
        == str(Path(workspace.folder).parent)
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.parquet"):
        read_parquet(spark, str(tmp_path / "absent.parquet"))


def test_csv_round_trips_values_and_overwrites_previous_export(spark, workspace):
    rows = [
        (datetime(2023, 3, 12, 2, 30, 0, 1), INF, True, ' "quoted", \\ padded '),
        (datetime(1970, 1, 1), -INF, False, ""),
        (None, 0.1 + 0.2, None, None),
    ]
    df = make_df(spark, rows, "t timestamp_ntz, x double, b boolean, s string")
    path = workspace.path("export")
    write_csv(df.limit(1), path)
    write_csv(df, path)
    assert collect_sorted_rows(read_csv(spark, path, df.schema)) == collect_sorted_rows(
        df
    )


def test_write_csv_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_append_matches_columns_by_name_and_ensure_table_preserves_existing_table(
    spark, workspace
):
    table = workspace.table("rows")
    ensure_table(spark, table, StructType.fromDDL("a int, b string, c int"))
    append_table(make_df(spark, [("x", 1)], "b string, a int"), table)
    ensure_table(spark, table, StructType.fromDDL("other int"))
    append_table(make_df(spark, [("x", 1)], "b string, a int"), table)
    assert collect_sorted_rows(read_table(spark, table)) == [(1, "x", None)] * 2
    with pytest.raises(ValueError, match="no column for id"):
        append_table(spark.range(1), table)


@pytest.mark.parametrize("write", [append_table, replace_table])
def test_failed_write_preserves_existing_rows(spark, workspace, write):
    table = workspace.table("rows")
    replace_table(spark.range(10, 12), table)
    with pytest.raises(Exception, match="broken"):
        write(make_failing_df(spark), table)
    assert collect_sorted_values(read_table(spark, table), "id") == [10, 11]


def test_replace_table_supports_self_overwrite_and_schema_changes(spark, workspace):
    table = workspace.table("rows")
    replace_table(spark.range(3), table)
    replace_table(read_table(spark, table).filter("id > 0"), table)
    replace_table(read_table(spark, table).selectExpr("string(id) AS text"), table)
    replace_table(
        read_table(spark, table).selectExpr("text", "int(text) AS part"),
        table,
        partition_by=["part"],
    )
    assert collect_sorted_rows(read_table(spark, table)) == [("1", 1), ("2", 2)]
    assert [entry.name for entry in spark.catalog.listTables(workspace.database)] == [
        "rows"
    ]


@pytest.mark.parametrize(
    ("stop_at", "ids"), [("DROP TABLE {}", [10]), ("RENAME TO {}", [0, 1])]
)
def test_interrupted_table_swap_leaves_old_or_new_rows(
    spark, workspace, monkeypatch, stop_at, ids
):
    table = workspace.table("rows")
    original_sql = spark.sql

    def run_sql_with_failure(statement):
        if statement.endswith(stop_at.format(quote_table_name(table))):
            raise RuntimeError("stopped")
        return original_sql(statement)

    replace_table(spark.range(10, 11), table)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(spark, "sql", run_sql_with_failure)
        replace_table(
            spark.range(2).selectExpr("id", "id AS part"), table, partition_by=["part"]
        )
    ensure_table(spark, table, StructType.fromDDL("id long"))
    assert collect_sorted_values(read_table(spark, table), "id") == ids
    replace_table(spark.range(1).toDF("other"), table)
    assert [entry.name for entry in spark.catalog.listTables(workspace.database)] == [
        "rows"
    ]


def test_replace_partitions_overwrites_adds_or_drops_only_listed_partitions(
    spark, workspace
):
    table, (january, february, march) = workspace.table("rows"), (
        date(2023, month, 1) for month in (1, 2, 3)
    )
    replace_table(
        make_df(spark, [(1, january), (2, february), (3, None)], "id int, m date"),
        table,
        partition_by=["m"],
    )
    replacement_df = make_df(spark, [(4, march), (5, None)], "id int, m date")
    with pytest.raises(ValueError, match="outside the partitions"):
        replace_partitions(replacement_df, table, "m", [march])
    replace_partitions(replacement_df, table, "m", [february, march, None])
    assert collect_sorted_rows(read_table(spark, table)) == [
        (1, january),
        (4, march),
        (5, None),
    ]
    replace_partitions(replacement_df.limit(0), table, "m", [None])
    assert collect_sorted_values(read_table(spark, table), "id") == [1, 4]


def test_version_is_superseded_when_no_partition_references_it(spark, workspace):
    def write_partitions(*partitions):
        replace_partitions(
            make_df(spark, [(0, part) for part in partitions], schema),
            table,
            "part",
            partitions,
        )

    table = workspace.table("rows")
    schema = StructType.fromDDL("id int, part int")
    ensure_table(spark, table, schema, ["part"])
    write_partitions(1, 2)
    first_version = Path(read_table(spark, table).inputFiles()[0]).parent.parent.name
    write_partitions(1)
    assert list_superseded_folders(spark, table) == []
    write_partitions(2)
    assert [Path(folder).name for folder in list_superseded_folders(spark, table)] == [
        first_version
    ]


def test_add_missing_columns_is_idempotent_and_defaults_to_null(spark, workspace):
    table = workspace.table("rows")
    replace_table(make_df(spark, [(1.0,)], "SPEED double"), table)
    assert add_missing_columns(spark, table, FEATURE_SCHEMA) == [
        name for name in FEATURE_COLUMNS if name != "speed"
    ]
    assert add_missing_columns(spark, table, FEATURE_SCHEMA) == []
    assert collect_sorted_rows(read_table(spark, table)) == [(1, None, None, None)]


def test_failed_export_preserves_previous_export(spark, workspace):
    df = spark.range(2)
    path = workspace.path("export")
    write_csv(df, path)
    with pytest.raises(Exception, match="broken"):
        write_csv(make_failing_df(spark), path)
    assert collect_sorted_values(read_csv(spark, path, df.schema), "id") == [0, 1]


@pytest.mark.parametrize(
    "layout", [{}, {"partition_by": ["part"]}, {"buckets": BucketSpec(4, "id")}]
)
def test_interrupted_append_resumes_idempotently_after_table_rewrite(
    spark, workspace, monkeypatch, layout
):
    def move_then_fail(*args):
        move(*args)
        raise RuntimeError("stopped")

    table = workspace.table("rows")
    receipt_path = workspace.path("receipt")
    df = spark.range(0, 12, 1, 3).selectExpr(
        "id", "nullif(concat('a b/', id % 3), 'a b/0') AS part"
    )
    replace_table(df.filter("id < 2"), table, **layout)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(appends, "move", move_then_fail)
        appends.append_idempotent(df.filter("id >= 2"), table, receipt_path)
    replace_table(read_table(spark, table), table, **layout)
    for _ in range(2):
        appends.append_idempotent(df.filter("id >= 2"), table, receipt_path)
        assert collect_sorted_rows(read_table(spark, table)) == collect_sorted_rows(df)
