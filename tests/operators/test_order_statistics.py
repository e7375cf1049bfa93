"""Tests for quantiles, ranks and running totals, using values that are adversarial for range bucketing."""

import math

import numpy as np
import pandas as pd
import pytest

from siftframe.operators.cells import CellIndex
from siftframe.operators.ordering import head, running_total, sort_rows, tail, top_rows
from siftframe.operators.quantiles import describe, compute_quantiles
from siftframe.operators.ranks import with_mid_ranks
from siftframe.runtime.limits import MAX_SORT_ROWS
from tests.comparing import assert_same_rows, make_df, get_executed_plan, to_tuples
from tests.conftest import create_session_with_settings

N = 1200


@pytest.fixture(scope="module")
def hard_values() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    return pd.DataFrame(
        {
            "every_scale": rng.choice([-1, 1], N) * 10.0 ** rng.uniform(-320, 150, N),
            "narrow": 1e15 + rng.integers(0, 5000, N),
            "converging": 1 + 2.0 ** -rng.integers(7, 53, N),
            "hot_value": np.where(
                rng.random(N) < 1 / 3, 100.0, rng.normal(100, 1e-6, N)
            ),
            "zeros": rng.choice([0.0, -0.0, 5e-324, -5e-324, math.nan], N),
        }
    )


@pytest.fixture(scope="module")
def hard_table(spark, hard_values):
    return make_df(
        create_session_with_settings(spark, {MAX_SORT_ROWS.key: "40"}),
        **hard_values.to_dict("list"),
    )


def test_describe_interpolates_quartiles(spark):
    df = make_df(
        spark,
        **{"a.b c": [1, 2, 3, 10, None], "gaps": [math.nan, None, None, None, None]},
    )
    expected = [
        ("a.b c", 4, 4.0, math.sqrt(50 / 3), 1.0, 1.75, 2.5, 4.75, 10.0),
        ("gaps", 0, *[None] * 7),
    ]
    assert_same_rows(describe(df), expected)


def test_describe_handles_single_row_constant_and_all_null_groups(spark):
    df = make_df(
        spark,
        g=["one", "same", "same", "same", "none", None],
        x=[2.0, 0.1, 0.1, 0.1, None, 9.0],
    )
    expected = {
        ("one", "x", 1, 2.0, None, *[2.0] * 5),
        ("same", "x", 3, 0.1, 0.0, *[0.1] * 5),
        ("none", "x", 0, *[None] * 7),
    }
    assert set(to_tuples(describe(df, by=["g"]))) == expected


def test_stddev_is_numerically_stable_for_large_values_with_small_variance(spark):
    offsets = np.random.default_rng(2).integers(-1000, 1000, 500).tolist()
    within_bucket = 5_000_000_000
    on_bucket_boundary = round(math.exp(22))
    df = make_df(
        spark,
        a=[within_bucket + offset for offset in offsets],
        b=[on_bucket_boundary + offset for offset in offsets],
    )
    assert [row.std for row in describe(df).collect()] == pytest.approx(
        [np.std(offsets, ddof=1)] * 2, rel=1e-11
    )


def test_multi_pass_quantiles_are_exact(hard_table, hard_values):
    probabilities = [0, 0.001, 0.25, 1 / 3, 0.5, 0.9, 1]
    actual = to_tuples(compute_quantiles(hard_table, hard_table.columns, probabilities))
    assert len(actual) == len(probabilities) * len(hard_table.columns)
    for column, n, probability, value in actual:
        assert n == hard_values[column].count()
        tolerance = 1e-12 if column == "every_scale" else 4e-16
        assert value == pytest.approx(
            hard_values[column].quantile(probability), rel=tolerance, abs=0
        )


def test_quantiles_reject_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        compute_quantiles(make_df(spark, x=[1.0]), ["x"], [50])


def test_non_constant_leaf_cells_stay_within_sort_limit(hard_table):
    index = CellIndex(hard_table, hard_table.columns)
    leaf_cells = [
        row
        for level in index.levels
        for row in level.table.select("_cell.*").collect()
        if row.parts is None
    ]
    assert 1 < len(index.levels) <= 8
    assert all(cell.n <= 40 or cell.low == cell.high for cell in leaf_cells)
    assert (
        sum(cell.n for cell in leaf_cells)
        == index.values.where("_value IS NOT NULL").count()
    )


def test_multi_pass_mid_ranks_are_exact(hard_table, hard_values):
    unpivoted_df = hard_table.unpivot([], hard_table.columns, "variable", "value")
    expected = hard_values.melt()
    expected["rank"] = expected.groupby("variable").value.rank()
    actual = (
        with_mid_ranks(unpivoted_df, {"value": "rank"}, ["variable"])
        .toArrow()
        .to_pandas()
    )
    sort_columns = ["variable", "rank"]
    actual, expected = (
        df.sort_values(sort_columns, ignore_index=True) for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(actual, expected, check_exact=True)


def test_low_cardinality_column_is_ranked_without_shuffle(spark):
    ranked_df = with_mid_ranks(make_df(spark, x=[3, 1, 3, None, 2]), {"x": "rank"})
    assert_same_rows(ranked_df, [(3, 3.5), (1, 1.0), (3, 3.5), (None, None), (2, 2.0)])
    assert "hashpartitioning" not in get_executed_plan(ranked_df)


@pytest.mark.parametrize("session", ["spark", "tight_spark"])
def test_running_total(session, request):
    df = make_df(
        request.getfixturevalue(session),
        g=[i % 3 > 0 for i in range(60)],
        x=[None, *range(1, 60)],
    )
    totals_df = running_total(df, {"x": "desc"}, "place", by=["g"])
    expected = [(False, x, i) for i, x in enumerate([*range(57, 0, -3), None], 1)]
    expected += [
        (True, x, i) for i, x in enumerate([x for x in range(59, 0, -1) if x % 3], 1)
    ]
    assert_same_rows(totals_df, expected)


def test_missing_values_sort_last_in_both_directions(spark):
    df = make_df(spark, x=[1.0, math.nan, 3.0, None, 3.0], name=list("abcde"))
    assert [
        row.name for row in sort_rows(df, {"x": "desc", "name": "desc"}).collect()
    ] == list("ecadb")
    top_df = top_rows(df, {"x": "asc", "name": "desc"}, 4).select("place", "name")
    assert_same_rows(top_df, enumerate("aecd", 1))


def test_head_and_tail_handle_composite_key_and_limit_above_row_count(spark):
    df = make_df(spark, a=[2, 1, 1, 2], b=[1, 2, 1, 2])
    assert_same_rows(head(df, ["a", "b"], 3), [(1, 1, 1), (2, 1, 2), (3, 2, 1)])
    assert_same_rows(tail(df, ["a", "b"], 3), [(1, 1, 2), (2, 2, 1), (3, 2, 2)])
    assert_same_rows(tail(df, ["a", "b"], 9), head(df, ["a", "b"], 9))
