"""Tests for Bloom filter semi and anti joins on key sets too large to broadcast."""

import pytest

from farelane.operators import membership
from farelane.operators.membership import (
    bloom_anti_join,
    bloom_semi_join,
    split_by_bloom_filter,
)
from tests.support import (
    make_df,
    physical_plan,
    collect_sorted_rows,
    collect_sorted_values,
)


def test_bloom_filter_has_no_false_negatives_few_false_positives_and_no_shuffle(spark):
    split = split_by_bloom_filter(spark.range(20_000), spark.range(0, 20_000, 5), "id")
    candidate_ids = collect_sorted_values(split.candidates, "id")
    unmatched_ids = collect_sorted_values(split.others, "id")
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert set(candidate_ids) >= set(range(0, 20_000, 5)) and len(candidate_ids) < 4_160
    assert "hashpartitioning" not in physical_plan(split.candidates) + physical_plan(
        split.others
    )


@pytest.mark.parametrize(
    "listed", [[], [None, 3, 3, 2**40, *range(-600, 600, 7)]], ids=["none", "many"]
)
def test_bloom_joins_match_regular_joins_when_filter_is_saturated(
    spark, as_if_large, monkeypatch, listed
):
    monkeypatch.setattr(membership, "MAX_FILTER_BLOCKS", 1)
    df = make_df(
        spark,
        [(str(key), key) for key in [None, *range(-500, 500)] * 2],
        "text string, id int",
    )
    keys_df = make_df(spark, [(key,) for key in listed], "id long")
    assert collect_sorted_rows(
        bloom_semi_join(df, keys_df, "id")
    ) == collect_sorted_rows(df.join(keys_df, "id", "left_semi"))
    assert collect_sorted_rows(
        bloom_anti_join(df, keys_df, "id")
    ) == collect_sorted_rows(df.join(keys_df, "id", "left_anti"))
