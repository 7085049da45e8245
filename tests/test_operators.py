"""Tests for column, schema conformance, ordering, join, deduplication, CDC and sampling operators."""

import math
import random
from collections import Counter
from datetime import datetime
from itertools import accumulate

import pytest
from pyspark import SparkContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from farelane.operators import joins, ordering
from farelane.operators.changes import (
    ChangeCounts,
    apply_changes,
    count_changes,
    latest_changes,
)
from farelane.operators.clustering import k_means
from farelane.operators.columns import (
    normalize_columns,
    project,
    rename_columns,
    union_all,
)
from farelane.operators.conform import conform_to_schema
from farelane.operators.duplicates import deduplicate_keep_first, find_new_rows
from farelane.operators.joins import join_lookup
from farelane.operators.ordering import (
    KeyRanges,
    assign_batches,
    validate_unique_key,
    with_batch_aligned_position,
    running_total,
)
from farelane.operators.profile import shape
from farelane.operators.ranking import preview
from farelane.operators.sampling import stratified_sample
from farelane.schema import TRIP_COLUMNS, TRIP_SCHEMA
from tests.support import (
    INF,
    NAN,
    make_df,
    physical_plan,
    collect_sorted_rows,
    session_settings,
    collect_sorted_values,
)


def test_column_names_are_lowercased_and_renamed_but_not_trimmed(spark):
    raw_df = make_df(
        spark, [(1, 2, 3)], "VendorID int, `Passenger Count` int, ` a.b` int"
    )
    renamed_df = rename_columns(
        normalize_columns(raw_df), {"vendorid": "vendor_id", "absent": "ignored"}
    )
    assert renamed_df.columns == ["vendor_id", "passenger_count", "_a.b"]
    assert collect_sorted_rows(project(renamed_df, ["_a.b", "_a.b"]).toDF("x")) == [
        (3,)
    ]


def test_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="fare_amount"):
        normalize_columns(make_df(spark, [], "`Fare Amount` int, fare_amount int"))
    with pytest.raises(ValueError, match="vendor_id"):
        rename_columns(
            make_df(spark, [], "vendorid int, vendor_id int"), {"vendorid": "vendor_id"}
        )


def test_union_all_resolves_columns_by_name_and_keeps_duplicates(spark):
    union_df = union_all(
        [
            make_df(spark, [(1, 2)], "a int, b int"),
            make_df(spark, [(2, 1), (0, 0)], "b int, a int"),
        ]
    )
    assert collect_sorted_rows(union_df) == [(0, 0), (1, 2), (1, 2)]
    assert collect_sorted_rows(shape(union_df)) == [(3, 2)]
    assert collect_sorted_rows(preview(union_df, 1, ["a"])) == [(0, 0)]


def test_conform_rounds_half_away_from_zero_and_adds_missing_columns(spark):
    rows = [(2.5, "N  "), (-0.5, ""), (32767.4, "Ñ"), (NAN, None)]
    conformed_df = conform_to_schema(
        make_df(spark, rows, "rate_code_id double, store_and_fwd_flag string"),
        TRIP_SCHEMA,
    )
    assert conformed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in TRIP_SCHEMA
    ]
    assert collect_sorted_rows(
        conformed_df, "rate_code_id", "store_and_fwd_flag", "extra"
    ) == [
        (-1, "", None),
        (3, "N", None),
        (32767, "Ñ", None),
        (None, None, None),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("rate_code_id double", 32767.5),
        ("rate_code_id double", INF),
        ("store_and_fwd_flag string", " N"),
    ],
)
def test_conform_raises_on_overflow_regardless_of_ansi_mode(spark, column, value, ansi):
    ansi_conf = {"spark.sql.ansi.enabled": ansi}
    with session_settings(spark, ansi_conf), pytest.raises(
        SparkRuntimeException, match="not fit"
    ):
        conform_to_schema(make_df(spark, [(value,)], column), TRIP_SCHEMA).collect()


def test_conform_rejects_unknown_columns_unless_explicitly_kept(spark):
    df = make_df(spark, [(1,)], "note int")
    assert conform_to_schema(df, TRIP_SCHEMA, keep=["note"]).columns == [
        "note",
        *TRIP_COLUMNS,
    ]
    with pytest.raises(ValueError, match="no column for note"):
        conform_to_schema(df, TRIP_SCHEMA)


def test_assigns_batches_in_key_order_with_skewed_keys(spark, as_if_large):
    keys = [
        -(2**63),
        2**63 - 1,
        *range(300),
        *range(2**62, 2**62 + 300),
        *(10**n for n in range(3, 18)),
    ]
    random.Random(0).shuffle(keys)
    batches_df = assign_batches(
        make_df(spark, [(key,) for key in keys], "id long"), "id", 100
    )
    assert collect_sorted_rows(batches_df) == [
        (key, position, position // 100) for position, key in enumerate(sorted(keys))
    ]


@pytest.mark.parametrize("size", [1, 7, 100, 315])
def test_spans_align_with_batches_and_require_one_shuffle(spark, as_if_large, size):
    keys = [-(2**40), *range(-1, 300), *(10**n for n in range(3, 16))]
    numbered_df = with_batch_aligned_position(
        make_df(spark, [(key,) for key in reversed(keys)], "id long"), "id", size
    )
    assert collect_sorted_rows(numbered_df, "id", "row_position") == [
        (key, position) for position, key in enumerate(keys)
    ]
    batch_counts_df = numbered_df.groupBy(
        "span", F.expr(f"row_position DIV {size}")
    ).count()
    assert physical_plan(batch_counts_df).count(") Exchange") == 1
    assert batch_counts_df.count() == math.ceil(len(keys) / size)


@pytest.mark.parametrize("first", [2**32 - 40, 2**53 - 25, 2**63 - 81, -(2**63)])
def test_spans_are_exact_for_extreme_key_values(spark, as_if_large, first):
    numbered_df = with_batch_aligned_position(spark.range(first, first + 80), "id", 7)
    assert collect_sorted_rows(numbered_df) == [
        (first + position, position // 28, position) for position in range(80)
    ]


@pytest.mark.parametrize(
    ("key", "problem"),
    [
        ("nullif(id, 3)", "is null in 1 of 80 rows"),
        ("greatest(id, 60)", "repeats the value 60"),
    ],
)
def test_null_or_duplicate_key_raises_descriptive_error(
    spark, as_if_large, key, problem
):
    df = spark.range(80).selectExpr(f"{key} AS id")
    with pytest.raises(
        (ValueError, SparkRuntimeException), match=f"The key id {problem}"
    ):
        with_batch_aligned_position(df, "id", 7).collect()
    with pytest.raises(ValueError, match=f"The key id {problem}"):
        validate_unique_key(df, "id")


@pytest.mark.parametrize(("sections", "close"), [(1000, 2900), (10, 3000)])
def test_key_range_size_is_bounded_with_outlier_keys_or_few_sections(
    spark, as_if_large, monkeypatch, sections, close
):
    monkeypatch.setattr(ordering, "MAX_SECTIONS", sections)
    keys_df = spark.range(3000).selectExpr(
        f"IF(id < {close}, id, id * 1000000000000) AS id"
    )
    assert (
        max(
            Counter(
                collect_sorted_values(
                    KeyRanges.sample(keys_df, "id", 3000).assign(keys_df), "_range"
                )
            ).values()
        )
        < 100
    )
    assert [
        position
        for _, position, _ in collect_sorted_rows(assign_batches(keys_df, "id", 9))
    ] == list(range(3000))


def test_k_means_raises_when_not_converged(spark):
    points_df = spark.range(30).selectExpr("double(id * id) AS x", "1 AS weight")
    with pytest.raises(RuntimeError, match="not settled after 1 iterations"):
        k_means(points_df, ["x"], "weight", 3, max_iterations=1)


def test_running_totals_restart_in_each_group(spark, as_if_large):
    rows = [(n, None if n % 3 else "a", n % 7 - 3) for n in range(400)]
    totals_df = running_total(
        make_df(spark, rows, "id long, g string, step long"),
        F.col("step"),
        "id",
        "total",
        by=["g"],
    )
    totals_by_id = dict(collect_sorted_rows(totals_df, "id", "total"))
    for group in ("a", None):
        group_rows = [row for row in rows if row[1] == group]
        assert [totals_by_id[row[0]] for row in group_rows] == list(
            accumulate(row[2] for row in group_rows)
        )


def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    df = spark.range(10)
    small_lookup_df, large_lookup_df = (
        make_df(spark, [(1, "x" * length)], "id long, s string") for length in (1, 999)
    )
    assert "BroadcastHashJoin" in physical_plan(
        join_lookup(df, small_lookup_df, ["id"])
    )
    assert "Broadcast" not in physical_plan(join_lookup(df, large_lookup_df, ["id"]))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_join_avoids_partition_skew_when_lookup_is_too_large_to_broadcast(
    spark, as_if_large, hot_key, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 16)
    skewed_df = spark.range(0, 60_000, 1, 16).selectExpr(
        f"int(IF(id % 2 = 0, {hot_key}, id % 5000)) AS key"
    )
    lookup_df = spark.range(5000).selectExpr("nullif(id, 0) AS key", "id AS value")
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_pdf = (
            join_lookup(skewed_df, lookup_df, ["key"])
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert (
        len(joined_pdf) == 60_000
        and (joined_pdf.key.fillna(0) == joined_pdf.value).all()
    )
    assert joined_pdf.task.value_counts(normalize=True).max() < 0.2


def test_deduplicate_preserves_null_and_nan_values_of_first_row(spark):
    rows = [
        (3, None, 0.0),
        (1, NAN, -0.0),
        (2, None, 0.0),
        (4, 0.0, None),
        (5, 0.0, NAN),
    ]
    first, second = collect_sorted_rows(
        deduplicate_keep_first(
            make_df(spark, rows, "id long, a double, b double"), "id"
        )
    )
    assert math.isnan(first[1]) and (first[0], *first[2:]) == (1, 0, 3, 3)
    assert second == (4, 0, None, 5, 2)


@pytest.mark.parametrize("held_copies", [1, 10])
def test_find_new_rows_deduplicates_and_treats_nan_as_null(spark, held_copies):
    incoming_df = make_df(
        spark,
        [(1, None), (2, 1.0), (2, 1.0), (None, None), (9, 0.0)],
        "a int, b double",
    )
    existing_df = make_df(spark, [(1, NAN), (9, -0.0)] * held_copies, "a int, b double")
    assert collect_sorted_rows(find_new_rows(incoming_df, existing_df)) == [
        (2, 1),
        (None, None),
    ]


def test_applies_latest_change_per_key_and_breaks_ties_by_highest_change_id(spark):
    earlier = datetime(2023, 1, 1)
    later = datetime(2023, 1, 2)
    change_log = [
        (9, 1, "upsert", earlier, "stale"),
        (1, 1, "upsert", later, "tied"),
        (2, 1, "upsert", later, "updated"),
        (3, 2, "delete", earlier, None),
        (4, 3, "Delete", later, None),
        (5, 4, "upsert", earlier, "inserted"),
        (6, 5, "delete", earlier, None),
    ]
    schema = (
        "change_id long, trip_id long, op string, changed_at timestamp_ntz, v string"
    )
    latest_df = latest_changes(make_df(spark, change_log * 2, schema))
    target_df = make_df(
        spark, [(1, "old"), (2, "old"), (3, "old")], "trip_id long, v string"
    )
    assert collect_sorted_rows(apply_changes(target_df, latest_df)) == [
        (1, "updated"),
        (3, "old"),
        (4, "inserted"),
    ]
    assert count_changes(target_df, latest_df) == ChangeCounts(
        inserted=1, updated=1, deleted=1
    )


def test_stratified_sample_has_exact_size_and_depends_on_seed_not_partitioning(
    spark, as_if_large
):
    df = spark.range(1401).selectExpr(
        "id", "CASE WHEN id < 1300 THEN 'hot' WHEN id < 1400 THEN 'even' END AS g"
    )
    sample = collect_sorted_rows(stratified_sample(df, "id", ["g"], 0.07))
    assert Counter(row[1:] for row in sample) == {
        ("hot", 1300): 91,
        ("even", 100): 7,
        (None, 1): 1,
    }
    assert (
        collect_sorted_rows(stratified_sample(df.repartition(3), "id", ["g"], 0.07))
        == sample
    )
    assert (
        collect_sorted_rows(stratified_sample(df, "id", ["g"], 0.07, seed=1)) != sample
    )
