"""Trip deduplication and matching of refunds to their original charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.values import row_hash
from farelane.operators.changes import DELETE
from farelane.operators.columns import nans_to_nulls, with_columns_evaluated_once
from farelane.operators.duplicates import deduplicate_keep_first
from farelane.operators.joins import join_lookup
from farelane.operators.membership import split_by_bloom_filter
from farelane.operators.ordering import with_position
from farelane.operators.outliers import drop_incomplete
from farelane.plans.maintenance.corrections import store_changes
from farelane.plans.trips import with_features
from farelane.schema import FEATURE_COLUMNS, ROUTE_COLUMNS, TIME_COLUMNS, TRIP_COLUMNS
from farelane.sources.files import read_dataset
from farelane.sources.tables import read_table, replace_table
from farelane.workspace import Workspace, pin, stage

# Columns that must match between a refund and its original charge.
_RIDE_KEY_COLUMNS = ("vendor_id", *TIME_COLUMNS, *ROUTE_COLUMNS)


def store_deduplicated_trips(trips: DataFrame, table: str) -> None:
    """Write the first occurrence of each trip, with ``last_trip_id`` and ``copies`` as audit columns.

    The comparison ignores audit columns from earlier runs and feature columns, which may be only partly populated.
    """
    if "trip_id" not in trips.columns:
        raise ValueError(
            "The table has no trip_id to tell the first copy by; load it with ids"
        )
    deduplicated = deduplicate_keep_first(
        trips.drop("last_trip_id", "copies", *FEATURE_COLUMNS), "trip_id"
    )
    replace_table(
        (
            with_features(deduplicated)
            if set(FEATURE_COLUMNS) & set(trips.columns)
            else deduplicated
        ),
        table,
    )


def delete_duplicate_trips(spark: SparkSession, table: str) -> None:
    """Delete duplicates that match on all 19 trip columns, keeping the row with the lowest ID.

    A Bloom filter of duplicate hashes selects the candidates, so only duplicates and a few false positives
    are shuffled as full rows, and only once. Candidates are compared by value and deleted by ID.
    """
    trips = nans_to_nulls(read_table(spark, table, ["trip_id", *TRIP_COLUMNS]))
    hashed = with_columns_evaluated_once(trips, {"hash": row_hash(TRIP_COLUMNS)})
    duplicate_hashes = stage(
        hashed.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = split_by_bloom_filter(
        hashed, duplicate_hashes, "hash"
    ).candidates.drop("hash")
    retained_ids = deduplicate_keep_first(candidates, "trip_id").select("trip_id")
    duplicate_ids = stage(
        candidates.select("trip_id").join(
            retained_ids.hint("merge"), "trip_id", "left_anti"
        )
    )
    null_columns = {
        name: F.lit(None).cast(trips.schema[name].dataType) for name in TRIP_COLUMNS
    }
    store_changes(
        duplicate_ids.withColumns({**null_columns, "op": F.lit(DELETE)}), table
    )


def pair_refunds(trips: DataFrame) -> DataFrame:
    """Match the n-th refund to the n-th charge per ride and amount; ``charge_trip_id`` is null if unmatched.

    Only rides with a refund are numbered. The row position is part of the match key, so even a
    heavily duplicated ride is distributed across tasks and yields one row per refund.
    """
    match_keys = [*_RIDE_KEY_COLUMNS, "magnitude"]
    is_refund = F.col("total_amount") < 0
    transactions = trips.select(
        "trip_id",
        *_RIDE_KEY_COLUMNS,
        "total_amount",
        F.abs("total_amount").alias("magnitude")
    )
    refunds = pin(transactions.filter(is_refund))
    digest = F.xxhash64(*match_keys).alias("digest")
    charges = (
        drop_incomplete(transactions).filter("total_amount > 0").select("*", digest)
    )
    candidates = pin(
        join_lookup(
            charges, refunds.select(digest).distinct(), ["digest"], "left_semi"
        ).drop("digest")
    )
    pairs = (
        with_position(
            refunds.unionByName(candidates),
            "trip_id",
            by=[*_RIDE_KEY_COLUMNS, "total_amount"],
        )
        .groupBy(*match_keys, "row_position")
        .agg(
            F.max(F.when(is_refund, F.col("trip_id"))).alias("refund_trip_id"),
            F.max(F.when(~is_refund, F.col("trip_id"))).alias("charge_trip_id"),
        )
        .filter("refund_trip_id IS NOT NULL")
    )
    return pairs.selectExpr(
        "refund_trip_id", "-magnitude AS total_amount", "charge_trip_id"
    )


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip table and return the first ID, last ID and row count of each group of identical trips."""
    table = Workspace.create(spark, "repair").table("trips")
    store_deduplicated_trips(read_dataset(spark, data_dir, "trips"), table)
    return read_table(spark, table, ["trip_id", "last_trip_id", "copies"])


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each refund with the charge that it reverses, and expose refunds that reverse nothing."""
    return pair_refunds(read_dataset(spark, data_dir, "trips"))
