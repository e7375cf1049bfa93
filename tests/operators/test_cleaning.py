"""Tests for reshaping, filters, missing values, outliers and scalar functions."""

import math

import pytest
from pyspark.sql.functions import col, expr

from siftframe.functions import sql
from siftframe.functions.columns import MissingColumnsError
from siftframe.functions.scalars import (
    prefix_label,
    round_half_even,
    bucketize_three_way,
)
from siftframe.operators import cleaning, filters, outliers, profiling, reshaping
from siftframe.operators.binning import histograms
from siftframe.operators.distributions import box_plot_stats
from siftframe.operators.sketches import estimate_top_values
from siftframe.operators.stages import Stage, apply_stages, audit_stages
from tests.comparing import assert_same_rows, make_df, get_executed_plan, to_tuples
from tests.made_up_tables import EDGE_CASE_STRINGS


@pytest.fixture
def mixed(spark):
    return make_df(
        spark,
        **{
            "a.b": [0.0, math.nan, 2.0],
            "c d": ["0", "", None],
            "e`f": [False, True, None],
        },
    )


def test_select_drop_and_rename_accept_unescaped_column_names(mixed):
    assert reshaping.select_columns(mixed, ["e`f", "a.b"]).columns == ["e`f", "a.b"]
    assert reshaping.select_numeric(mixed).columns == ["a.b"]
    assert reshaping.drop_columns(mixed, ["a.b", "e`f", "a.b"]).columns == ["c d"]
    assert reshaping.rename_columns(mixed, ["x", "y", "z"]).columns == ["x", "y", "z"]
    assert reshaping.rename_columns(mixed, {"a.b": "c d", "c d": "a.b"}).columns == [
        "c d",
        "a.b",
        "e`f",
    ]


def test_unknown_column_or_wrong_name_count_raises(mixed):
    with pytest.raises(MissingColumnsError, match="typo"):
        reshaping.drop_columns(mixed, ["typo"])
    with pytest.raises(ValueError, match="2 names for the 3 columns"):
        reshaping.rename_columns(mixed, ["x", "y"])


def test_filters_exclude_nan(mixed):
    assert filters.filter_between(mixed, "a.b", above=0).count() == 1
    assert filters.filter_between(mixed, "a.b", below=2).count() == 1
    assert filters.filter_by_values(mixed, "a.b", [0, math.nan]).count() == 1
    assert filters.drop_incomplete_rows(mixed).count() == 1


def test_filters_are_pushed_down_to_scan(spark, awkward_dir):
    parcels_df = spark.read.parquet(
        str(awkward_dir / "properties_2017.parquet")
    ).select("id", "roomcnt")
    plan = get_executed_plan(
        filters.filter_by_values(
            filters.filter_between(parcels_df, "roomcnt", below=5), "id", [1, 2]
        )
    )
    assert "LessThan(roomcnt,5.0)" in plan and "In(id, [1,2])" in plan
    assert "ReadSchema: struct<id:bigint,roomcnt:double>" in plan


def test_zero_detection_depends_on_type_and_empty_string_is_not_missing(mixed):
    indicators_df = profiling.cell_indicators(mixed, [], mixed.columns)
    assert_same_rows(
        indicators_df, [(0, 1, 0, 0, 0, 1), (1, 0, 0, 0, 0, 0), (0, 0, 1, 0, 1, 0)]
    )
    assert_same_rows(profiling.distinct_values(mixed, "a.b"), [(0.0,), (2.0,), (None,)])


def test_missing_count_distribution_handles_very_wide_table(spark):
    wide_df = spark.range(4).selectExpr(
        *[f"IF(id > {i % 4}, id, NULL) AS c{i}" for i in range(1000)]
    )
    expected = [(1000 - 250 * i, 1, 1 - i / 4) for i in range(4)]
    assert_same_rows(profiling.missing_count_distribution(wide_df), expected)


def test_top_values_are_padded_when_there_are_too_few_heavy_hitters(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, -1, id) AS x")
    top_values = to_tuples(
        estimate_top_values(df, ["x"], count_error=0.01).orderBy("place")
    )
    assert [row[1] for row in top_values] == list(range(1, 11)) and len(
        {row[2] for row in top_values}
    ) == 10
    assert top_values[0][2:] == ("-1", pytest.approx(10_000, abs=300), 30_000)
    assert all(int(value) % 3 and n == 1 for _, _, value, n, _ in top_values[1:])


@pytest.mark.parametrize(
    ("share", "out_of", "needed"),
    [(0.5, 5, 2), (0.5, 7, 4), (0.7, 35, 24), (0.7, 45, 31)],
)
def test_min_required_count_rounds_half_to_even(share, out_of, needed):
    assert cleaning.min_required_count(share, out_of) == needed


def test_row_sparsity_ignores_dropped_columns(spark):
    df = make_df(
        spark,
        a=[1, 2, 3, 4, None],
        b=[1.0, 2.0, math.nan, None, None],
        sparse=[None] * 4 + [1],
    )
    assert_same_rows(
        cleaning.drop_sparse_columns_and_rows(df, 0.5, 0.8), [(1, 1.0), (2, 2.0)]
    )


def test_imputed_values_are_not_truncated(spark):
    df = make_df(spark, whole=[1, 2, None], gaps=[None, math.nan, None])
    assert_same_rows(
        cleaning.fill_medians(df, df.columns), [(1.0, None), (2.0, None), (1.5, None)]
    )
    assert_same_rows(
        cleaning.fill_constants(df, {"gaps": 6}), [(1, 6.0), (2, 6.0), (None, 6.0)]
    )


def test_value_on_iqr_fence_is_outlier_but_within_box_plot_whiskers(spark):
    df = make_df(spark, g=[0] * 5, x=[1, 2, 3, 4, 7])
    assert sorted(row.x for row in outliers.remove_outliers(df, ["x"]).collect()) == [
        1,
        2,
        3,
        4,
    ]
    assert [
        row.x
        for row in outliers.flag_group_outliers(df, "x", ["g"]).collect()
        if row.is_outlier
    ] == [7]
    assert_same_rows(
        box_plot_stats(df, ["x"]).select("whisker_high", "n_high_outliers"), [(7.0, 0)]
    )


def test_trimming_stops_on_convergence_or_empty_result(spark):
    converged_result = outliers.trim_until_stable(
        make_df(spark, x=[1, 2, 3, 4, 5, 6, 14, 100, None]), "x"
    )
    assert [
        (row.n_before, row.n_after) for row in converged_result.passes.collect()
    ] == [(8, 7), (7, 6), (6, 6)]
    assert_same_rows(converged_result.rows, [(x,) for x in range(1, 7)])
    empty_result = outliers.trim_until_stable(make_df(spark, x=[5, 5, 5, 5, 9]), "x")
    assert_same_rows(empty_result.passes, [(1, 5, 0, 5.0, 5.0)])
    assert empty_result.rows.count() == 0


def test_histograms_include_empty_bins_and_max_value(spark):
    df = make_df(spark, x=[1, 2, 3, 10], same=[1.7] * 4, none=[None] * 4)
    expected = [("x", 0, 1.0, 4.0, 3), ("x", 1, 4.0, 7.0, 0), ("x", 2, 7.0, 10.0, 1)]
    assert_same_rows(histograms(df, ["x", "none"], 3), expected)
    assert_same_rows(
        histograms(df, ["same"], pad_constants=False).filter("n > 0"),
        [("same", 5, 1.7, 1.7, 4)],
    )


def test_audit_matches_applying_stages_incrementally(spark):
    df = make_df(spark, key=[1, 1, 2, 3], x=[1, None, 5, None], y=[1, 1, 1, None])
    fill_projection = {"key": "key", "x": "coalesce(x, 0)"}
    identity_projection = {column: column for column in df.columns}
    stages = [
        Stage("has_y", identity_projection, "y > 0"),
        Stage("filled", fill_projection),
        Stage("small", fill_projection, "x < 3"),
    ]
    expected = [
        (1, "has_y", 3, 2, 3, 1),
        (2, "filled", 3, 2, 2, 0),
        (3, "small", 1, 1, 2, 0),
    ]
    assert_same_rows(audit_stages(df, stages, "key"), expected)
    assert [apply_stages(df, stages[:n]).count() for n in (1, 2, 3)] == [3, 3, 1]


def test_round_half_even_rounds_after_scaling(spark):
    df = make_df(spark, x=[0.125, 0.545, 2.675, 250.0])
    rounded_df = df.select(round_half_even(col("x"), 2), round_half_even(col("x"), -2))
    assert to_tuples(rounded_df) == [
        (0.12, 0.0),
        (0.55, 0.0),
        (2.68, 0.0),
        (250.0, 200.0),
    ]


def test_bucketize_prefix_label_and_map_codes(spark):
    df = make_df(
        spark, x=[0.0, 1.0, 2.0, 3.0, math.nan, None], code=[1, 2, 3, None, 1, 1]
    )
    bucket_col = bucketize_three_way(col("x"), 1, 2, ("low", "mid", "high"))
    label_col = prefix_label("c_", col("code"))
    actual = to_tuples(
        df.select(
            bucket_col,
            label_col,
            expr(sql.map_codes("code", {1: "one", 2: "two"}, "other")),
        )
    )
    assert [row[0] for row in actual] == ["low", "mid", "mid", "high", None, None]
    assert [row[1:] for row in actual[1:4]] == [
        ("c_2", "two"),
        ("c_3", "other"),
        (None, "other"),
    ]


def test_literals_round_trip_through_sql(spark):
    strings = [*EDGE_CASE_STRINGS, "it's", "${spark.app.name}", "\\u0041", "100%_"]
    values = [*strings, 0.1 + 0.2, -5e-324, -math.inf, -(2**63), None]
    assert list(spark.range(1).selectExpr(*map(sql.constant, values)).first()) == values
