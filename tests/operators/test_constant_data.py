"""Tests for constant columns, where merging variances across partitions yields a rounding error instead of zero."""

import pytest

from siftframe.operators.distributions import kernel_densities
from siftframe.operators.reports import Target, explore_against_target, explore_jointly
from siftframe.operators.scaling import Scaling
from siftframe.operators.significance import (
    group_t_tests,
    mann_whitney,
    spearman,
    spearman_pairs,
)
from siftframe.operators.sketches import estimate_description
from tests.comparing import assert_same_rows

CONSTANTS = {"area": 1665.0, "year": 2016.0, "error": 0.1}


@pytest.fixture(params=[11, 13])
def rows(request, spark):
    """Return a DataFrame with constant columns in two equal-sized partitions."""
    constant_exprs = [
        f"IF(id < 0, 0, {value}D) AS {name}" for name, value in CONSTANTS.items()
    ]
    return spark.range(0, 2 * request.param, numPartitions=2).selectExpr(
        "id", "id % 2 AS flag", "1 AS zip", *constant_exprs
    )


@pytest.mark.parametrize("max_error", [None, 0.01])
def test_rank_correlation_with_constant_column_is_null(rows, max_error):
    assert_same_rows(
        spearman(rows, ["area"], "id", max_error).select("rho", "p_value"),
        [(None, None)],
    )
    assert_same_rows(
        spearman(rows, ["id"], "area", max_error).select("rho", "p_value"),
        [(None, None)],
    )


def test_rank_correlation_between_constant_columns_is_null(rows):
    assert_same_rows(
        spearman_pairs(rows, ["area", "year", "id"]).select("rho", "p_value"),
        [(None, None)] * 3,
    )


def test_mann_whitney_p_value_is_null_when_all_values_tie(rows):
    assert mann_whitney(rows, ["flag"], "error").first().p_value is None


def test_t_statistic_is_null_for_constant_group(spark, rows):
    other_group_df = spark.range(3).selectExpr("2 AS zip", "-id AS error")
    result = (
        group_t_tests(
            rows.select("zip", "error").union(other_group_df), "error", ["zip"]
        )
        .filter("zip = 1")
        .first()
    )
    assert (result.mean, result.t_statistic, result.p_value, result.verdict) == (
        0.1,
        None,
        None,
        "not_significant",
    )


def test_kernel_densities_skip_constant_columns(rows):
    assert kernel_densities(rows, list(CONSTANTS), ["zip"]).count() == 0


def test_standard_scaling_uses_unit_scale_for_constant_columns(rows):
    column_scalings = Scaling.standard(rows, list(CONSTANTS)).columns
    assert {
        name: (params.offset, params.scale) for name, params in column_scalings.items()
    } == {k: (v, 1) for k, v in CONSTANTS.items()}


def test_estimated_stddev_is_zero_for_constant_columns(rows):
    assert [
        row.std for row in estimate_description(rows, list(CONSTANTS)).collect()
    ] == [0, 0, 0]


def test_reports_return_null_or_empty_results_for_constant_columns(spark):
    df = spark.range(0, 26, numPartitions=2).selectExpr(
        "id", "id % 2 AS flag", "1 AS zip", "1665D + 0 * id AS area"
    )
    report = explore_against_target(df, ["id"], ["flag"], ["id"], Target("area", "zip"))
    assert (
        report["mann_whitney"].first().p_value is None
        and report["spearman"].first().rho is None
    )
    assert (
        explore_jointly(
            df.selectExpr("*", "0 AS pool"), ["id"], ["area"], "zip", "pool"
        )["violins"].count()
        == 0
    )
