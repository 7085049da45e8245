"""Document keys and helpers for adding result columns to documents while preserving other columns."""

import os
from collections.abc import Collection, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.workspace import stage

DOC_KEY_COLUMNS = ("doc", "digest")
DOC_KEY_SCHEMA = "doc long, digest long"

_MAX_DOC_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> list[Column]:
    """Return the non-null composite key that identifies and orders documents: the id and a hash of the text."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return [doc_id.alias("doc"), F.xxhash64("text").alias("digest")]


def join_on_document_key(
    docs: DataFrame, results: DataFrame, how: str = "left", once: bool = False
) -> DataFrame:
    """Join ``docs`` to ``results``, which has one row per document key. If ``once`` is set, deduplicate by key."""
    new_cols = [name for name in results.columns if name not in DOC_KEY_COLUMNS]
    *keys, row_num_col = (
        make_unique_name([*docs.columns, *new_cols], name)
        for name in (*DOC_KEY_COLUMNS, "number")
    )
    keyed = docs.withColumns(dict(zip(keys, document_key(), strict=True))).drop(
        *new_cols
    )
    joined = keyed.join(
        results.select(*DOC_KEY_COLUMNS, *new_cols).toDF(*keys, *new_cols), keys, how
    )
    if once:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
        joined = joined.withColumn(row_num_col, row_number).filter(
            F.col(row_num_col) == 1
        )
    return joined.drop(*keys, row_num_col)


def explode_records(df: DataFrame, records: Column) -> DataFrame:
    """Explode the struct array ``records`` into one row per struct and expand its fields into columns.

    Spark evaluates a generator only once, regardless of how many filters and projections use its fields.
    """
    field_names = df.select(F.inline(records)).columns
    temp_col = make_unique_name([*df.columns, *field_names], "record")
    exploded = df.withColumn(temp_col, F.explode(records))
    return exploded.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def expand_struct(df: DataFrame, record: Column) -> DataFrame:
    """Add the fields of the struct ``record`` as columns."""
    return explode_records(df, F.array(record))


def materialize(df: DataFrame) -> DataFrame:
    """Stage ``df`` in shared storage and clean up its shuffle files so they do not accumulate across steps."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def make_unique_name(existing_names: Collection[str], name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with the lower-cased ``existing_names``."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name in lowercase_names:
        name = f"_{name}"
    return name


def collect_sorted_structs(fields: Sequence[str]) -> Column:
    """Aggregate a group's rows into an array of structs sorted by ``fields``."""
    return F.sort_array(F.collect_list(F.struct(*fields)))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory) / name)
