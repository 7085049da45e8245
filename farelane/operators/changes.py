"""Apply a change data capture (CDC) log of upserts and deletes to a keyed table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.operators.joins import broadcast_if_small
from farelane.operators.membership import bloom_anti_join

UPSERT = "upsert"
DELETE = "delete"

# Ordering columns for changes to the same key; the change with the highest values takes precedence.
CHANGE_ORDER = ("changed_at", "change_id")


@dataclass(frozen=True)
class ChangeCounts:
    """Counts of the rows affected by a merge. Deletes of nonexistent keys are not counted."""

    inserted: int
    updated: int
    deleted: int


def is_upsert() -> Column:
    """Return a predicate that is true for upserts."""
    return F.col("op") == UPSERT


def latest_changes(change_log: DataFrame, key: str = "trip_id") -> DataFrame:
    """Return the latest upsert or delete for each key, ignoring any other ``op``.

    Uses an aggregation instead of a window, so hot keys are partially aggregated before the shuffle.
    """
    non_key_cols = [name for name in change_log.columns if name != key]
    latest = F.max_by(F.struct(*non_key_cols), F.struct(*CHANGE_ORDER)).alias("winner")
    return (
        change_log.filter(F.col("op").isin(UPSERT, DELETE))
        .groupBy(key)
        .agg(latest)
        .select(key, "winner.*")
    )


def changed_rows(
    target: DataFrame, changes: DataFrame, key: str = "trip_id"
) -> DataFrame:
    """Return the ``target`` rows that the latest ``changes`` update or delete, each with the matching ``op``."""
    return target.join(broadcast_if_small(changes.select(key, "op")), key)


def apply_changes(
    target: DataFrame, changes: DataFrame, key: str = "trip_id"
) -> DataFrame:
    """Return ``target`` merged with ``changes``, which should be the materialized output of :func:`latest_changes`.

    The target is joined only to the changed keys, or a Bloom filter of them, to avoid shuffling it.
    Columns missing from the change log are null in upserted rows.
    """
    unchanged = bloom_anti_join(target, changes.select(key), key).select(
        *target.columns
    )
    upserts = changes.filter(is_upsert()).select(
        *(name for name in target.columns if name in changes.columns)
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def count_changes(
    target: DataFrame, changes: DataFrame, key: str = "trip_id"
) -> ChangeCounts:
    """Count the rows that the latest ``changes`` insert, update and delete, reading only the target's key column."""
    matched = changed_rows(target, changes, key).select("op", F.lit(True).alias("hit"))
    combined = matched.unionByName(changes.select("op", F.lit(False).alias("hit")))
    is_matched = F.col("hit")
    upserted, updated, deleted = combined.agg(
        F.count_if(~is_matched & is_upsert()),
        F.count_if(is_matched & is_upsert()),
        F.count_if(is_matched & ~is_upsert()),
    ).first()
    return ChangeCounts(upserted - updated, updated, deleted)
