"""Test the CLI against the Spark catalog."""

from datetime import datetime, timedelta

import pytest

from farelane.cli import main
from farelane.schema import CHANGE_SCHEMA, MESSAGE_SCHEMA
from farelane.sources.tables import read_table, replace_table
from tests.support import (
    make_df,
    make_raw_df,
    collect_sorted_rows,
    make_trip,
    make_trips_df,
    collect_sorted_values,
)


@pytest.fixture
def raw_path(spark, tmp_path) -> str:
    trips = [
        make_trip("2023-01-01"),
        make_trip("2023-01-02"),
        make_trip("2023-01-02", passenger_count=None),
        make_trip("2023-01-03", 0),
    ]
    make_raw_df(spark, trips).write.parquet(str(tmp_path / "raw"))
    return str(tmp_path / "raw")


def test_load_clean_and_trend_with_catalog_tables(spark, workspace, raw_path, capsys):
    trips_table = workspace.table("trips")
    cleaned_table = workspace.table("cleaned")
    main(["load", raw_path, "--table", trips_table, "--ignore", "file_id"], spark)
    main(["clean", "--table", trips_table, "--to-table", cleaned_table], spark)
    main(["trend", "--table", trips_table], spark)
    assert read_table(spark, cleaned_table).count() == 3
    assert "Peak: $20.00" in capsys.readouterr().out


def test_load_new_is_idempotent(spark, workspace, raw_path):
    table = workspace.table("trips")
    for _ in range(2):
        main(["load-new", raw_path, "--table", table, "--ignore", "file_id"], spark)
    assert read_table(spark, table).count() == 4


def test_load_fitting_quarantines_out_of_range_rows(spark, workspace):
    table = workspace.table("trips")
    quarantine_table = workspace.table("quarantine")
    path = workspace.path("raw")
    make_raw_df(spark, [make_trip(), make_trip(vendor_id=40_000)]).write.parquet(path)
    main(
        [
            "load-fitting",
            path,
            "--table",
            table,
            "--quarantine",
            quarantine_table,
            "--ignore",
            "file_id",
        ],
        spark,
    )
    assert collect_sorted_values(read_table(spark, table), "vendor_id") == [1]
    assert collect_sorted_values(read_table(spark, quarantine_table), "vendorid") == [
        40_000
    ]


def test_follow_changes_applies_cdc_to_deduplicated_table(spark, workspace):
    source_table = workspace.table("loaded")
    table = workspace.table("trips")
    changelog_path = workspace.path("log")
    replace_table(
        make_trips_df(spark, [make_trip(), make_trip(), make_trip(minutes=5)]),
        source_table,
    )
    delete_event = {
        "change_id": 1,
        "trip_id": 3,
        "op": "delete",
        "changed_at": datetime(2023, 2, 1),
    }
    make_df(spark, [delete_event], CHANGE_SCHEMA).write.parquet(changelog_path)
    main(["deduplicate", "--table", source_table, "--to-table", table], spark)
    state_args = [
        "--ledger",
        workspace.table("ledger"),
        "--checkpoint",
        workspace.path("checkpoint"),
    ]
    main(["follow-changes", changelog_path, "--table", table, *state_args], spark)
    assert collect_sorted_rows(read_table(spark, table), "trip_id", "copies") == [
        (1, 2)
    ]


def test_follow_messages_loads_valid_and_quarantines_malformed_payloads(
    spark, workspace
):
    table = workspace.table("trips")
    quarantine_table = workspace.table("quarantine")
    feed_path = workspace.path("feed")
    # The truncated payload is synthetic test data.
    messages = [
        (1, datetime(2023, 7, 1), '{"vendor_id": 2}'),
        (2, datetime(2023, 7, 1), '{"vendor_id"'),
    ]
    make_df(spark, messages * 2, MESSAGE_SCHEMA).write.parquet(feed_path)
    table_args = ["--table", table, "--quarantine", quarantine_table]
    main(
        [
            "follow-messages",
            feed_path,
            *table_args,
            "--checkpoint",
            workspace.path("checkpoint"),
        ],
        spark,
    )
    main(["compact-stream", "--table", table, "--order", "message_id"], spark)
    assert collect_sorted_rows(read_table(spark, table), "message_id", "vendor_id") == [
        (1, 2)
    ]
    assert collect_sorted_rows(
        read_table(spark, quarantine_table), "message_id", "status"
    ) == [(2, "malformed")]


def test_rebuild_writes_all_three_tables(spark, workspace, raw_path):
    table_args = [
        f"--{option}={workspace.table(option)}"
        for option in ("table", "cleaned", "trend")
    ]
    main(
        ["rebuild", raw_path, "--ignore", "file_id", "--run-id", "first", *table_args],
        spark,
    )
    assert collect_sorted_values(
        read_table(spark, workspace.table("trend")), "loaded_rows"
    ) == [1, 1, 2]


@pytest.mark.parametrize("layout", [[], ["--buckets", "2"]])
def test_compact_backfill_and_merge(spark, workspace, layout, capsys):
    table = workspace.table("trips")
    changelog_path = workspace.path("log")
    replace_table(make_trips_df(spark, [make_trip(), make_trip()]), table)
    changes = [
        make_trip(minutes=20, change_id=n, trip_id=n, op=op)
        for n, op in ((1, "delete"), (3, "upsert"))
    ]
    make_df(
        spark,
        [row | {"changed_at": datetime(2023, 2, 1)} for row in changes],
        CHANGE_SCHEMA,
    ).write.parquet(changelog_path)
    main(["compact", "--table", table, *layout], spark)
    main(["backfill", "--table", table], spark)
    main(["merge", changelog_path, "--table", table], spark)
    assert collect_sorted_rows(read_table(spark, table), "trip_id", "speed") == [
        (2, 12),
        (3, 6),
    ]
    main(["superseded", "--table", table], spark)
    assert "trips.versions" in capsys.readouterr().out


def test_follow_skips_processed_files_on_restart(spark, workspace, raw_path):
    table = workspace.table("trips")
    for _ in range(2):
        main(
            [
                "follow",
                raw_path,
                "--table",
                table,
                "--checkpoint",
                workspace.path("checkpoint"),
            ],
            spark,
        )
    assert read_table(spark, table).count() == 4


def test_queries_are_listed_with_descriptions_and_run_by_name(
    spark, workspace, awkward_dir, capsys
):
    with pytest.raises(SystemExit):
        main(["query", "--help"], spark)
    assert "Pair each refund with the charge" in capsys.readouterr().out
    main(
        ["query", "iqr_fences", awkward_dir, "--to-parquet", workspace.path("fences")],
        spark,
    )
    assert collect_sorted_values(
        spark.read.parquet(workspace.path("fences")), "column_name"
    ) == ["fare_amount", "trip_distance"]


def test_large_trend_output_and_chunk_audit_are_not_truncated(spark, workspace, capsys):
    table = workspace.table("trips")
    audit_table = workspace.table("audit")
    replace_table(
        make_trips_df(
            spark,
            [
                make_trip(str(datetime(2021, 1, 1) + timedelta(day)))
                for day in range(1000)
            ],
        ),
        table,
    )
    for options, expected_lines in (([], 1001), (["--preview", "3"], 4)):
        main(["trend", "--table", table, *options], spark)
        assert len(capsys.readouterr().out.splitlines()) == expected_lines
    main(
        ["clean", "--table", table, "--chunk-rows", "2", "--audit-table", audit_table],
        spark,
    )
    assert collect_sorted_rows(
        read_table(spark, audit_table), "batch_id", "rows_in"
    ) == [(batch_id, 2) for batch_id in range(500)]


def test_load_deduplicate_merge_and_clean_in_chunks(spark, workspace, raw_path):
    table = workspace.table("trips")
    cleaned_table = workspace.table("cleaned")
    changelog_path = workspace.path("log")
    make_df(
        spark, [(1, 2, "delete", datetime(2023, 2, 1), *[None] * 19)], CHANGE_SCHEMA
    ).write.parquet(changelog_path)
    main(
        ["load", raw_path, "--table", table, "--ignore", "file_id", "--with-ids"], spark
    )
    main(["load", raw_path, "--table", table, "--ignore", "file_id"], spark)
    assert collect_sorted_values(read_table(spark, table), "trip_id") == list(
        range(1, 9)
    )
    main(["deduplicate", "--table", table, "--to-table", table], spark)
    main(["merge", changelog_path, "--table", table], spark)
    main(
        ["clean", "--table", table, "--to-table", cleaned_table, "--chunk-rows", "2"],
        spark,
    )
    assert collect_sorted_rows(
        read_table(spark, cleaned_table), "trip_id", "batch_id"
    ) == [(1, 0), (4, 1)]

    table_args = [
        "--table",
        table,
        "--cleaned",
        cleaned_table,
        "--audit-table",
        workspace.table("audit"),
    ]
    main(
        [
            "upkeep",
            raw_path,
            "--ignore",
            "file_id",
            "--changes",
            changelog_path,
            "--chunk-rows",
            "3",
            *table_args,
        ],
        spark,
    )
    assert collect_sorted_values(read_table(spark, table), "trip_id") == [1, 3, 4, 6]
    assert collect_sorted_rows(read_table(spark, workspace.table("audit"))) == [
        (0, 3, 1, 0, 0, 2, 20),
        (1, 1, 0, 0, 0, 1, 10),
    ]


@pytest.mark.parametrize(
    "upkeep",
    [
        ["compact"],
        ["compact", "compact --buckets 2"],
        ["compact", "deduplicate --to-table {}"],
    ],
)
def test_load_new_is_idempotent_across_table_layouts(
    spark, workspace, raw_path, upkeep
):
    table = workspace.table("trips")
    replace_table(make_trips_df(spark, [make_trip("2023-01-01")]), table)
    for command in upkeep:
        main([*command.format(table).split(), "--table", table], spark)
    for _ in range(2):
        main(["load-new", raw_path, "--table", table, "--ignore", "file_id"], spark)
    assert collect_sorted_values(read_table(spark, table), "trip_id") == [1, 2, 3, 4]


def test_streaming_sink_supports_batch_loads_and_rewrites_between_runs(
    spark, workspace, raw_path
):
    table = workspace.table("trips")
    landing_dir = workspace.path("landing")
    batch_commands = [
        ["load", raw_path, "--ignore", "file_id"],
        ["backfill"],
        ["compact"],
        ["superseded"],
    ]
    for run_number, command in enumerate(batch_commands, start=1):
        make_raw_df(
            spark, [make_trip(), make_trip(None), make_trip(f"2023-0{run_number}-01")]
        ).write.mode("append").parquet(landing_dir)
        main(
            [
                "follow",
                landing_dir,
                "--table",
                table,
                "--checkpoint",
                workspace.path("checkpoint"),
            ],
            spark,
        )
        main([*command, "--table", table], spark)
        assert read_table(spark, table).count() == 3 * run_number + 4
    assert (
        read_table(spark, table)
        .filter("pickup_month <=> trunc(pickup_datetime, 'month')")
        .count()
        == 16
    )
