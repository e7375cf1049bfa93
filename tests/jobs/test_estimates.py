"""Tests that approximate statistics stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from siftframe.plans import estimates
from siftframe.plans.inputs import (
    PROPERTIES_SQL,
    PROPERTY_MEASURES,
    SOLD_PROPERTIES_SQL,
    TAX_VALUE,
)
from tests import brute_force
from tests.comparing import assert_same_rows


def assert_near_quantile(
    estimate: float, values: pd.Series, p: float, rank_error: float
) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (p + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (p - rank_error) * len(values) - 1


def test_approx_describe(case):
    parcels = case.query(PROPERTIES_SQL)[PROPERTY_MEASURES]
    rows = case.run(estimates.approx_describe)
    exact = parcels.describe().T[["count", "mean", "std", "min", "max"]].reset_index()
    assert_same_rows(
        rows[["column_name", "n", "mean", "std", "min_value", "max_value"]], exact
    )
    assert rows[rows.n == 0][["q1", "median", "q3"]].isna().all().all()
    for row in rows[rows.n > 0].itertuples():
        for p, estimate in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            assert_near_quantile(estimate, parcels[row.column_name].dropna(), p, 0.0005)


def test_approx_distinct_counts(case):
    parcels = case.query(PROPERTIES_SQL)
    rows = case.run(estimates.approx_distinct_counts)
    assert_same_rows(rows[["column_name", "n_present"]], parcels.count().items())
    for row in rows.itertuples():
        assert row.distinct_estimate == pytest.approx(
            parcels[row.column_name].nunique(), rel=0.04
        )
        assert row.distinct_estimate <= row.n_present


def test_approx_top_values(case):
    rows = case.run(estimates.approx_top_values).sort_values("place")
    for column in (
        "regionidzip",
        "censustractandblock",
        "propertycountylandusecode",
        "propertyzoningdesc",
    ):
        counts = case.query(
            f"SELECT {column}::VARCHAR AS value FROM properties_2017"
        ).value.value_counts()
        top_values, max_error = rows[rows.column_name == column], 0.0005 * counts.sum()
        assert list(top_values.place) == list(range(1, min(10, len(counts)) + 1))
        assert (
            top_values.value_text.is_unique
            and top_values.n_estimate.is_monotonic_decreasing
        )
        assert (top_values.n_present == counts.sum()).all()
        true_counts = counts[top_values.value_text].to_numpy()
        assert (np.abs(top_values.n_estimate - true_counts) <= max_error).all()
        assert all(
            (counts.drop(top_values.value_text) <= count + 2 * max_error).all()
            for count in true_counts
        )


def test_approx_group_outliers(case):
    passthrough_columns = ["parcelid", "regionidzip", TAX_VALUE]
    rows = case.run(estimates.approx_group_outliers)
    assert_same_rows(
        rows[passthrough_columns],
        case.query(PROPERTIES_SQL)[passthrough_columns].dropna(),
    )
    iqr_margin = 1.5 * (rows.q3 - rows.q1)
    assert (
        rows.is_outlier
        != rows[TAX_VALUE].between(
            rows.q1 - iqr_margin, rows.q3 + iqr_margin, "neither"
        )
    ).all()
    for _, zip_rows in rows.groupby("regionidzip"):
        for p, quartile_estimates in {0.25: zip_rows.q1, 0.75: zip_rows.q3}.items():
            assert quartile_estimates.nunique() == 1
            assert_near_quantile(
                quartile_estimates.iloc[0], zip_rows[TAX_VALUE], p, 0.002
            )


def test_approx_spearman(case):
    sales = case.query(SOLD_PROPERTIES_SQL)
    rows = case.run(estimates.approx_spearman)
    assert sorted(rows.measure) == sorted(PROPERTY_MEASURES)
    for row in rows.itertuples():
        n, rho, _ = brute_force.spearman(sales[row.measure], sales.logerror)
        assert row.n == n
        assert (
            np.isnan(row.rho_estimate)
            if rho is None
            else abs(row.rho_estimate - rho) <= 0.01
        )
