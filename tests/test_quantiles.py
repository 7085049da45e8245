"""Tests for exact quantiles, using NumPy as the reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelane.operators import quantiles
from farelane.operators.quantiles import (
    QUARTILES,
    group_quantiles,
    quartiles,
    table_quantiles,
)
from tests.support import INF, NAN, make_df, collect_sorted_rows

PROBABILITIES = {"least": 0.0, **QUARTILES, "most": 1.0}


def expected(values):
    return pytest.approx(
        (len(values), *np.quantile(values, list(PROBABILITIES.values()))), rel=1e-13
    )


def make_double_df(spark, values):
    return make_df(spark, [(value,) for value in values], "x double")


def test_quartiles_are_interpolated(spark):
    assert collect_sorted_rows(
        quartiles(make_double_df(spark, [4.0, NAN, 2.0, None, 1.0, 3.0]), "x")
    ) == [(4, 1.75, 3.25)]


def test_quantiles_are_null_when_all_values_are_missing(spark):
    assert tuple(
        table_quantiles(make_double_df(spark, [None, NAN]), "x", QUARTILES)
    ) == (0, None, None, None)


def test_extreme_values_are_ordered_correctly(spark):
    values = [INF, -1.7e308, 5e-324, 0.0, 1e-310, -INF, 1.7e308, -0.0, 1e-320]
    assert tuple(
        table_quantiles(make_double_df(spark, values), "x", PROBABILITIES)
    ) == (9, -INF, 0, 5e-324, 1e-310, INF)


@settings(max_examples=12)
@given(
    st.lists(
        st.floats(0, 1e9) | st.floats(1, 1.00001) | st.sampled_from([1.0, 2.5]),
        min_size=1,
        max_size=60,
    )
)
def test_quantiles_match_numpy(spark, values):
    assert tuple(
        table_quantiles(make_double_df(spark, values), "x", PROBABILITIES)
    ) == expected(values)


def test_values_in_same_bucket_are_resolved_over_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_CUTS_PER_SLICE", 16)
    values = (1e6 + np.random.default_rng(0).exponential(1e-3, 1500)).tolist()
    assert tuple(
        table_quantiles(make_double_df(spark, values), "x", PROBABILITIES)
    ) == expected(values)


def test_quantiles_converge_independently_for_skewed_null_and_single_row_groups(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(quantiles, "_CUTS_PER_SLICE", 64)
    rng = np.random.default_rng(1)
    groups = {
        "hot": -5 + rng.normal(0, 1e-7, 2000),
        "lone": [7.0],
        "tied": [2.0] * 50,
        None: rng.normal(0, 9, 101),
    }
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("empty", NAN)]
    actual_df = group_quantiles(
        make_df(spark, rows, "g string, x double"), "x", PROBABILITIES, ["g"]
    )
    assert {row[0]: row[1:] for row in collect_sorted_rows(actual_df)} == {
        name: expected(values) for name, values in groups.items()
    }


def test_weights_are_treated_as_frequencies(spark):
    weighted_df = make_df(spark, [(1.0, 5), (2.0, 1), (10.0, 2)], "x double, n long")
    assert tuple(
        table_quantiles(weighted_df, "x", PROBABILITIES, weight="n")
    ) == expected([1] * 5 + [2] + [10] * 2)


def test_counts_beyond_32_bits_are_exact(spark):
    weighted_df = make_df(
        spark, [(1 + n * 1e-9, 10**12) for n in range(6)], "x double, n long"
    )
    assert table_quantiles(
        weighted_df, F.col("x"), QUARTILES, weight="n"
    ).median == pytest.approx(1 + 2.5e-9, abs=1e-15)


def test_rejects_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        table_quantiles(make_double_df(spark, [1.0]), "x", {"q": 25})
