import math

import pandas as pd
import pytest

from siftframe.functions.tails import chi_square_tail, normal_tail, student_t_two_sided
from siftframe.operators.contingency import Crosstab, flag_rates
from siftframe.operators.reports import Target, explore_against_target
from siftframe.operators.significance import (
    chi_square,
    group_t_tests,
    mann_whitney,
    spearman,
)
from siftframe.runtime.limits import MAX_LEVELS
from tests import brute_force
from tests.comparing import assert_same_rows, make_df
from tests.conftest import create_session_with_settings


def expand_contingency_table(counts: list[list[int]]) -> dict[str, list[int]]:
    pairs = [
        (i, j)
        for i, row in enumerate(counts)
        for j, n in enumerate(row)
        for _ in range(n)
    ]
    return {"a": [i for i, _ in pairs], "b": [j for _, j in pairs]}


def test_tail_probabilities_keep_relative_precision_at_extreme_values(spark):
    cases = [
        (x, dof)
        for x in (0.0, 1e-4, 0.9, 2.5, 11.0, 36.0, 60.0)
        for dof in (1, 2, 7, 500, 10**6, 10**8, 10**11)
    ]
    df = make_df(spark, x=[x for x, _ in cases], dof=[dof for _, dof in cases])
    tail_exprs = [
        normal_tail("x"),
        student_t_two_sided("-x", "dof"),
        chi_square_tail("x * x", "least(dof, 500)"),
    ]
    for x, dof, *actual in df.selectExpr("x", "dof", *tail_exprs).collect():
        expected = [
            brute_force.normal_tail(x),
            brute_force.student_t_two_sided_p_value(x, dof),
            brute_force.chi_square_tail(x * x, min(dof, 500)),
        ]
        assert actual == pytest.approx(expected, rel=1e-8, abs=0)


def test_chi_square_applies_continuity_correction_at_one_degree_of_freedom(spark):
    result = chi_square(
        make_df(spark, **expand_contingency_table([[10, 20], [30, 40]])), ["a"], ["b"]
    ).first()
    assert (result.chi2, result.dof, result.p_value) == pytest.approx(
        (0.4464285714, 1, 0.5040358665)
    )


@pytest.mark.parametrize(
    "counts",
    [
        [[5, 0], [0, 7]],
        [[3, 3], [3, 4]],
        [[9, 0, 2], [0, 4, 0], [1, 0, 8]],
        [[4, 5, 6]],
    ],
)
def test_chi_square_handles_empty_cells_small_residuals_and_single_level(spark, counts):
    data = expand_contingency_table(counts)
    expected = brute_force.chi_square(pd.Series(data["a"]), pd.Series(data["b"]))
    assert_same_rows(
        chi_square(make_df(spark, **data), ["a"], ["b"]), [("a", "b", *expected)]
    )


def test_mann_whitney_handles_ties_empty_sample_and_zero_variance(spark):
    df = make_df(
        spark,
        y=[1, 2, 2, 3, 5, 2, 4, 5, 6, 7, 8],
        usual=[0] * 5 + [1] * 6,
        one_sided=[0] * 11,
        all_tied=[None, 0, 0, None, None, 1, *[None] * 5],
    )
    results = mann_whitney(df, df.columns[1:], "y").collect()
    actual = {row.variable: (row.n1, row.n2, row.u, row.p_value) for row in results}
    assert actual["usual"] == pytest.approx((5, 6, 4.5, 0.0647689697))
    assert actual["one_sided"] == (11, 0, None, None)
    assert actual["all_tied"] == (2, 1, 1.0, None)


def test_mann_whitney_rejects_unknown_alternative(spark):
    with pytest.raises(ValueError, match="two-sided"):
        mann_whitney(make_df(spark, flag=[0], y=[1]), ["flag"], "y", ["bigger"])


def test_spearman_handles_ties_perfect_correlation_and_insufficient_data(spark):
    df = make_df(
        spark,
        y=[1, 2, 3, 4, 5],
        tied=[5, 6, 7, 8, 7],
        rising=[0.1, 0.2, 0.7, None, math.nan],
        falling=[9, 7, 5, 3, 1],
        constant=[1] * 5,
        two=[1, 2, None, None, None],
    )
    actual = {
        row.variable: tuple(row)[1:]
        for row in spearman(df, df.columns[1:], "y").collect()
    }
    assert actual.pop("tied") == pytest.approx((5, 0.8207826817, 0.0885870053))
    assert actual == {
        "rising": (3, 1, 0),
        "falling": (5, -1, 0),
        "constant": (5, None, None),
        "two": (2, None, None),
    }


def test_t_tests_skip_zero_variance_groups(spark):
    groups = ["up"] * 3 + ["flat"] * 3 + ["single", None]
    df = make_df(spark, g=groups, x=[9.0, 9.1, 9.2, 0.1, 0.1, 0.1, 0.2, 0.2])
    actual = {row.g: row for row in group_t_tests(df, "x", ["g"]).collect()}
    assert {
        group: row.verdict for group, row in actual.items() if row.p_value is not None
    } == {"up": "higher"}
    assert set(actual) == {"up", "flat", "single"} and actual[
        "up"
    ].overall_mean == pytest.approx(3.5)


def test_crosstab_wide_and_long_formats(spark):
    crosstab = Crosstab(
        make_df(spark, a=["x", "x", "y", None], b=[1, 2, 2, 2]), "a", "b"
    )
    assert_same_rows(crosstab.wide(), [("x", 1, 1), ("y", 0, 1)])
    assert_same_rows(
        crosstab.cells(),
        [
            ("x", 1, 1, 2 / 3),
            ("x", 2, 1, 4 / 3),
            ("y", 1, 0, 1 / 3),
            ("y", 2, 1, 2 / 3),
        ],
    )


def test_crosstab_requires_only_one_low_cardinality_column(spark):
    df = make_df(
        create_session_with_settings(spark, {MAX_LEVELS.key: "5"}),
        few=[0, 1] * 10,
        many=range(20),
        more=range(20),
    )
    assert Crosstab(df, "few", "many").cells().count() == 40
    with pytest.raises(ValueError, match="over 5 levels"):
        Crosstab(df, "many", "more").cells()


def test_confidence_interval_is_null_for_single_row_class(spark):
    rates_df = flag_rates(
        make_df(spark, flag=[True, False, True, None], c=[1, 1, 2, 2]),
        ["flag"],
        "c",
        "All",
    )
    expected = [
        ("1", 2, 0.5, 0.5 + 1.96 * 0.5),
        ("2", 1, 1.0, None),
        ("All", 3, 2 / 3, 2 / 3 + 1.96 / 3),
    ]
    assert_same_rows(rates_df.select("c", "n", "rate", "ci_high"), expected)


def test_wide_crosstab_includes_margins_and_requested_levels(spark):
    crosstab = Crosstab(
        make_df(spark, a=[1, 1, 1, 2, None], b=[10, 9, 9, 9, 9]), "a", "b"
    )
    wide_df = crosstab.wide("All", row_levels=[3], column_levels=[8])
    assert wide_df.columns == ["a", "8", "9", "10", "All"]
    assert_same_rows(
        wide_df,
        [("1", 0, 2, 1, 3), ("2", 0, 1, 0, 1), ("3", 0, 0, 0, 0), ("All", 0, 3, 1, 4)],
    )


@pytest.mark.parametrize("n_levels", [60, 100, 150, 200])
def test_crosstab_level_limit_is_inclusive(spark, n_levels):
    limited_spark = create_session_with_settings(spark, {MAX_LEVELS.key: str(n_levels)})
    assert (
        Crosstab(
            limited_spark.range(n_levels).selectExpr("id AS a", "id AS b"), "a", "b"
        )
        .cells()
        .count()
        == n_levels**2
    )
    with pytest.raises(ValueError, match=MAX_LEVELS.key):
        Crosstab(
            limited_spark.range(n_levels + 1).selectExpr("id AS a", "id AS b"), "a", "b"
        ).cells()


@pytest.mark.parametrize("gap", [2.0, None])
def test_report_matches_standalone_tests_with_and_without_rank_reuse(spark, gap):
    df = make_df(
        spark,
        id=range(7),
        flag=[0, 1, 1, 0, 1, 1, 0],
        x=[3.0, gap, 1, 1, 8, 5, 9],
        y=[1.0, 2, 2, 4, 3, 7, None],
    ).selectExpr("*", "y > 2 AS high", "1 AS always")
    report = explore_against_target(
        df, ["id"], ["flag", "always"], ["x"], Target("y", "high")
    )
    assert_same_rows(report["spearman"], spearman(df, ["x"], "y"))
    assert_same_rows(report["mann_whitney"], mann_whitney(df, ["flag", "always"], "y"))
    assert_same_rows(report["chi_square"], chi_square(df, ["flag", "always"], ["high"]))
