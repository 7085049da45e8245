"""Parquet input and CSV export on any file system supported by Spark."""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelane.sources.storage import exists, list_names, move

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# These options preserve infinities, nulls, surrounding whitespace and quotes on a round trip.
CSV_OPTIONS = {
    "header": True,
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def read_parquet(
    spark: SparkSession, path: str, merge_schema: bool = False
) -> DataFrame:
    """Read a Parquet file, folder or glob, optionally merging schemas across files."""
    try:
        return spark.read.option("mergeSchema", merge_schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"There is no Parquet input at {path}") from error
        raise


def read_parquet_by_schema(
    spark: SparkSession, path: str, normalize_name: Callable[[str], str] = str.lower
) -> list[DataFrame]:
    """Read a Parquet file, folder or glob with possible schema drift, returning one DataFrame per schema.

    Publishers occasionally change column types (e.g. double to bigint), and Spark cannot merge such files.
    Names that ``normalize_name`` maps to the same value must not become separate columns either. The sorted
    file list is bisected until each group merges; only the file footers are read, on executors.
    """
    if (
        merged_df := _try_read_merged(
            lambda: read_parquet(spark, path, merge_schema=True), normalize_name
        )
    ) is not None:
        return [merged_df]
    files = [
        uri_to_literal_path(uri)
        for uri in sorted(read_parquet(spark, path).inputFiles())
    ]
    files_by_schema = defaultdict(list)
    for schema, file_group in group_files_by_schema(spark, files, normalize_name):
        files_by_schema[schema.toDDL()] += file_group
    # Set basePath to preserve the partition columns encoded in folder names.
    options = {} if _GLOB_CHARACTER.search(path) else {"basePath": path}
    return [
        spark.read.schema(schema).options(**options).parquet(*paths)
        for schema, paths in files_by_schema.items()
    ]


def uri_to_literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so readers treat it as a literal path."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri))


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a named dataset, such as ``trips``, under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named dataset from ``data_dir``."""
    return read_parquet(spark, dataset_path(data_dir, name))


def write_csv(df: DataFrame, path: str) -> None:
    """Export ``df`` as a folder of CSV files with headers, replacing any previous export.

    Files are staged and moved into place once complete, so a failed write leaves the previous export intact.
    Replaced exports are kept under ``<path>.versions``. Raises ``FileExistsError`` if ``path`` has other content.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    unexpected_entries = [
        name for name in list_names(spark, path) if not _is_export_entry(name)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} is not an earlier CSV export: it holds {unexpected_entries[0]}"
        )
    version_path = f"{path}.versions/{uuid.uuid4().hex}"
    df.write.options(**CSV_OPTIONS, timestampNTZFormat=CSV_TIME_FORMAT).csv(
        f"{version_path}.new"
    )
    if exists(spark, path):
        move(spark, path, f"{version_path}.superseded")
    move(spark, f"{version_path}.new", path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with an explicit schema. A header mismatch or malformed record fails the job."""
    # With a null marker that never occurs, unquoted empty fields stay null and quoted ones read as empty strings.
    strict_options = {"mode": "FAILFAST", "enforceSchema": False, "nullValue": "\0"}
    return spark.read.schema(schema).options(**CSV_OPTIONS, **strict_options).csv(path)


def group_files_by_schema(
    spark: SparkSession,
    files: Sequence[str],
    normalize_name: Callable[[str], str] = str.lower,
) -> Iterator[tuple[StructType, Sequence[str]]]:
    """Recursively bisect ``files`` into schema-compatible groups, yielding each merged schema with its files."""
    if len(files) == 1:
        yield spark.read.parquet(*files).schema, files
    elif (
        merged_df := _try_read_merged(
            lambda: spark.read.parquet(*files, mergeSchema=True), normalize_name
        )
    ) is not None:
        yield merged_df.schema, files
    else:
        middle = len(files) // 2
        yield from group_files_by_schema(spark, files[:middle], normalize_name)
        yield from group_files_by_schema(spark, files[middle:], normalize_name)


def _try_read_merged(
    read_fn: Callable[[], DataFrame], normalize_name: Callable[[str], str]
) -> DataFrame | None:
    """Return the result of ``read_fn``, or ``None`` if types conflict or normalized column names collide."""
    try:
        merged_df = read_fn()
    except Py4JJavaError as error:
        # When an executor rather than the driver detects the conflict, the error condition is only in the message.
        if "CANNOT_MERGE_SCHEMAS" in str(error):
            return None
        raise
    return (
        merged_df
        if len(set(map(normalize_name, merged_df.columns))) == len(merged_df.columns)
        else None
    )


def _is_export_entry(name: str) -> bool:
    return name in ("_SUCCESS", "_temporary") or (
        name.startswith("part-") and ".csv" in name
    )
