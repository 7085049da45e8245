"""The command line: load trip files, clean a trip table, and report its revenue trend."""

import argparse
import csv
import logging
import sys
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from farelane.operators.ranking import preview
from farelane.operators.series import MOVING_AVERAGE_ROWS
from farelane.plans.cleaning.chunks import CHUNK_ROWS
from farelane.plans.cleaning.jobs import clean_database_table, clean_table
from farelane.plans.end_to_end import StageTables, run_all_stages
from farelane.plans.ingest.legacy import load_with_quarantine
from farelane.plans.ingest.load import (
    load_trip_files,
    load_trip_files_into_database,
    read_trip_files,
)
from farelane.plans.ingest.overlap import insert_new_trips
from farelane.plans.maintenance.corrections import merge_changes
from farelane.plans.maintenance.features import fill_features
from farelane.plans.maintenance.layout import bucket_by_trip_id, compact_by_month
from farelane.plans.maintenance.repairs import store_deduplicated_trips
from farelane.plans.maintenance.upkeep import MaintenanceTables, run_maintenance
from farelane.plans.revenue.trend import table_trend
from farelane.queries import find_queries
from farelane.schema import CHANGE_SCHEMA, MESSAGE_SCHEMA, RAW_TRIP_SCHEMA
from farelane.session import build_session
from farelane.sources.database import PASSWORD_VARIABLE, Database
from farelane.sources.files import read_parquet
from farelane.sources.routing import save_result
from farelane.sources.tables import read_table, list_superseded_folders
from farelane.streaming.corrections import start_applying_changes
from farelane.streaming.ingest import start_loading
from farelane.streaming.messages import start_loading_messages
from farelane.streaming.runner import StreamRun, compact_batches, read_file_stream
from farelane.workspace import pin

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. Exceptions propagate so the process exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("farelane").setLevel(logging.INFO)
    start_time = time.monotonic()
    args.run(spark or build_session(args.master, dict(args.conf)), args)
    log.info("%s took %.1f seconds", args.command, time.monotonic() - start_time)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        "ignore": args.ignore,
        "with_ids": args.with_ids,
        "zone": args.source_zone,
    }
    if database := _database_from_args(args):
        load_trip_files_into_database(
            spark, args.paths, database, args.table, **options
        )
    else:
        load_trip_files(spark, args.paths, args.table, **options)


def _run_load_new(spark: SparkSession, args: argparse.Namespace) -> None:
    insert_new_trips(read_trip_files(spark, args.paths, args.ignore), args.table)


def _run_load_with_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    raw_df = spark.read.parquet(*args.paths, mergeSchema=True)
    load_with_quarantine(raw_df, args.table, args.quarantine, ignore=args.ignore)


def _run_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.audit_table and args.chunk_rows is None:
        raise ValueError("--audit-table needs --chunk-rows")
    options = {
        "target": args.to_table,
        "csv_path": args.to_csv,
        "key": args.key,
        "chunk_rows": args.chunk_rows,
    }
    if database := _database_from_args(args):
        report = clean_database_table(spark, database, args.table, **options)
    else:
        report = clean_table(spark, args.table, **options)
    if args.audit_table:
        save_result(report.chunk_audit, table=args.audit_table, database=database)
    elif report.chunk_audit is not None:
        _print_rows(report.chunk_audit.orderBy("batch_id"))
    preview(report.cleaned).show(truncate=False)


def _run_trend(spark: SparkSession, args: argparse.Namespace) -> None:
    database = _database_from_args(args)
    trend_df = table_trend(spark, args.table, args.window, database, args.key)
    if args.to_table or args.to_csv:
        save_result(pin(trend_df), args.to_csv, args.to_table, database)
    else:
        _print_rows(trend_df, args.preview)


def _run_rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    run_all_stages(
        spark,
        args.paths,
        StageTables(args.table, args.cleaned, args.trend),
        args.run_id,
        args.ignore,
    )


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    merge_changes(read_parquet(spark, args.changes), args.table)


def _run_maintenance(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = MaintenanceTables(args.table, args.cleaned, args.audit_table)
    run_maintenance(
        args.paths,
        read_parquet(spark, args.changes),
        tables,
        args.chunk_rows,
        args.ignore,
    )


def _run_deduplicate(spark: SparkSession, args: argparse.Namespace) -> None:
    store_deduplicated_trips(read_table(spark, args.table), args.to_table)


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    fill_features(spark, args.table)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.buckets:
        bucket_by_trip_id(spark, args.table, args.buckets)
    else:
        compact_by_month(spark, args.table)


def _run_list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in list_superseded_folders(spark, args.table):
        print(folder)


def _run_stream_files(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_df = read_file_stream(spark, args.landing, RAW_TRIP_SCHEMA)
    start_loading(
        stream_df, args.table, StreamRun(args.checkpoint, args.interval)
    ).awaitTermination()


def _run_stream_messages(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_df = read_file_stream(spark, args.landing, MESSAGE_SCHEMA)
    config = StreamRun(args.checkpoint, args.interval)
    start_loading_messages(
        stream_df, args.table, args.quarantine, config
    ).awaitTermination()


def _run_stream_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_df = read_file_stream(spark, args.landing, CHANGE_SCHEMA)
    config = StreamRun(args.checkpoint, args.interval)
    start_applying_changes(
        stream_df, args.table, args.ledger, config
    ).awaitTermination()


def _run_compact_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    compact_batches(spark, args.table, args.order)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = find_queries()[args.name](spark, args.data_dir)
    if args.to_parquet:
        result_df.write.parquet(args.to_parquet)
    else:
        _print_rows(result_df, args.preview)


def _print_rows(df: DataFrame, limit: int | None = None) -> None:
    """Print up to ``limit`` rows as TSV. Without a limit, stream all rows to the driver one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator() if limit is None else df.take(limit))


def _database_from_args(args: argparse.Namespace) -> Database | None:
    return Database(args.jdbc_url, args.user) if args.jdbc_url else None


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    common.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting as KEY=VALUE",
    )

    table = argparse.ArgumentParser(add_help=False)
    table.add_argument("--table", required=True, help="the trip table")

    files = argparse.ArgumentParser(add_help=False)
    files.add_argument("paths", nargs="+", help="Parquet files, folders or globs")
    files.add_argument(
        "--ignore",
        action="append",
        default=[],
        metavar="COLUMN",
        help="an input column to leave out",
    )

    jdbc = argparse.ArgumentParser(add_help=False)
    jdbc.add_argument(
        "--jdbc-url",
        help="use the tables of this SQL database instead of Spark's catalog",
    )
    jdbc.add_argument(
        "--user",
        help=f"the database user; the password is read from {PASSWORD_VARIABLE}",
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--key",
        help="a unique integer column, which orders chunks and splits database reads",
    )
    output.add_argument("--to-table", help="replace this table with the result")
    output.add_argument(
        "--to-csv", help="replace this CSV export with the result; wins over --to-table"
    )

    stream = argparse.ArgumentParser(add_help=False)
    stream.add_argument("landing", help="the folder in which files land")
    stream.add_argument(
        "--checkpoint",
        required=True,
        help="the shared folder that records the progress",
    )
    stream.add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )

    display = argparse.ArgumentParser(add_help=False)
    display.add_argument(
        "--preview",
        type=int,
        metavar="ROWS",
        help="print only this many rows instead of all",
    )

    quarantine = argparse.ArgumentParser(add_help=False)
    quarantine.add_argument(
        "--quarantine", required=True, help="the table for the rows that do not fit"
    )

    parser = argparse.ArgumentParser(prog="farelane", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=[common, *parents]
        )
        subparser.set_defaults(run=handler)
        return subparser

    load = add_command(
        "load",
        _run_load,
        "append Parquet trip files to the typed trip table",
        table,
        files,
        jdbc,
    )
    load.add_argument(
        "--with-ids",
        action="store_true",
        help="give a new table a trip_id in load order",
    )
    load.add_argument(
        "--source-zone",
        default="UTC",
        help="the time zone in which to read times stored as instants",
    )
    add_command(
        "load-new",
        _run_load_new,
        "append only the trips that the table does not hold yet",
        table,
        files,
    )
    add_command(
        "load-fitting",
        _run_load_with_quarantine,
        "append the rows that fit and quarantine the others",
        table,
        files,
        quarantine,
    )
    clean = add_command(
        "clean",
        _run_clean,
        "drop incomplete trips and outliers and add features",
        table,
        jdbc,
        output,
    )
    clean.add_argument(
        "--chunk-rows", type=int, help="give each run of this many trips its own fences"
    )
    clean.add_argument(
        "--audit-table",
        help="replace this table with each chunk's removals instead of printing them",
    )
    trend = add_command(
        "trend",
        _run_trend,
        "report daily revenue, its average and its extrema",
        table,
        jdbc,
        output,
        display,
    )
    trend.add_argument(
        "--window",
        type=int,
        default=MOVING_AVERAGE_ROWS,
        help="rows in the moving average",
    )
    rebuild = add_command(
        "rebuild",
        _run_rebuild,
        "rebuild the trip, cleaned and trend tables, restartably",
        table,
        files,
    )
    rebuild.add_argument("--cleaned", required=True, help="the cleaned table")
    rebuild.add_argument("--trend", required=True, help="the trend table")
    rebuild.add_argument(
        "--run-id", required=True, help="repeat an id to resume that run"
    )
    merge = add_command(
        "merge",
        _run_merge,
        "merge a log of upserts and deletes into the trip table",
        table,
    )
    merge.add_argument("changes", help="the Parquet files of the log")
    maintenance = add_command(
        "upkeep",
        _run_maintenance,
        "load, deduplicate, correct and clean a trip table with ids",
        table,
        files,
    )
    maintenance.add_argument(
        "--changes", required=True, help="the Parquet files of the log of corrections"
    )
    maintenance.add_argument("--cleaned", required=True, help="the cleaned table")
    maintenance.add_argument(
        "--audit-table", required=True, help="the table for each chunk's removals"
    )
    maintenance.add_argument(
        "--chunk-rows",
        type=int,
        default=CHUNK_ROWS,
        help="the trips that share their fences",
    )
    deduplicate = add_command(
        "deduplicate",
        _run_deduplicate,
        "keep the copy of each trip with the least trip_id",
        table,
    )
    deduplicate.add_argument(
        "--to-table", required=True, help="replace this table with the result"
    )

    add_command(
        "backfill",
        _run_backfill,
        "add and fill the four feature columns of the trip table",
        table,
    )
    compact = add_command(
        "compact",
        _run_compact,
        "rewrite the trip table into monthly partitions of even files",
        table,
    )
    compact.add_argument(
        "--buckets",
        type=int,
        help="instead, use this many buckets of trip_id, for large merges",
    )
    add_command(
        "superseded",
        _run_list_superseded,
        "list the folders that a table no longer uses",
        table,
    )
    add_command(
        "follow",
        _run_stream_files,
        "load each file that lands in a folder exactly once",
        table,
        stream,
    )
    add_command(
        "follow-messages",
        _run_stream_messages,
        "load each valid JSON message once",
        table,
        stream,
        quarantine,
    )
    follow_changes = add_command(
        "follow-changes",
        _run_stream_changes,
        "apply corrections as they land, in any order",
        table,
        stream,
    )
    follow_changes.add_argument(
        "--ledger", required=True, help="the table that remembers the applied changes"
    )
    compact_stream = add_command(
        "compact-stream",
        _run_compact_stream,
        "merge the micro-batches of a stopped stream's table",
        table,
    )
    compact_stream.add_argument(
        "--order",
        action="append",
        default=[],
        metavar="COLUMN",
        help="a key to sort the files by",
    )

    query = add_command("query", _run_query, "run a query on a data folder", display)
    query.epilog = "\n".join(
        f"{name:28} {query_fn.__doc__}" for name, query_fn in find_queries().items()
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.add_argument(
        "name", choices=find_queries(), metavar="NAME", help="one of the queries below"
    )
    query.add_argument(
        "data_dir", help="the folder with trips.parquet and the other datasets"
    )
    query.add_argument(
        "--to-parquet",
        help="write the result to this new folder instead of printing it",
    )
    return parser
