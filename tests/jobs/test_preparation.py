"""Tests for splitting, sampling and scaling: exact sizes, preserved values and determinism across data layouts."""

import math

import numpy as np
import pandas as pd
import pytest

from siftframe.plans import charts, inspection, preparation, segments
from siftframe.plans.homes import CLEAN_PROPERTIES_SQL
from siftframe.plans.inputs import (
    AREA,
    PROPERTIES_SQL,
    SALES_SQL,
    SHOPPER_MEASURES,
    TAX_VALUE,
)
from tests.comparing import assert_same_rows


def assert_holdout_sizes(split: pd.Series) -> None:
    n_test = math.ceil(0.2 * len(split))
    n_validate = math.ceil(0.3 * (len(split) - n_test))
    sizes = [(split == name).sum() for name in ("train", "validate", "test")]
    assert sizes == [len(split) - n_test - n_validate, n_validate, n_test]


def assert_train_share_sizes(split: pd.Series) -> None:
    assert (split != "test").sum() == math.floor(0.8 * len(split))
    assert (split == "train").sum() == math.floor(0.75 * math.floor(0.8 * len(split)))


def assert_scaled_by_training_rows(
    rows: pd.DataFrame, scaled_columns: dict[str, str]
) -> None:
    for column, scaled_column in scaled_columns.items():
        train = rows[column][rows.split == "train"]
        np.testing.assert_allclose(
            rows[scaled_column],
            (rows[column] - train.min()) / ((train.max() - train.min()) or 1),
        )


def test_prepare_properties(case):
    job = preparation.prepare_properties
    rows = case.run(job)
    passthrough_columns = ["parcelid", "logerror", AREA, TAX_VALUE]
    assert_same_rows(
        rows[passthrough_columns], case.query(CLEAN_PROPERTIES_SQL)[passthrough_columns]
    )
    assert_holdout_sizes(rows.split)
    scaled_columns = {
        "logerror": "logerror_scaled",
        AREA: "area_scaled",
        TAX_VALUE: "value_scaled",
    }
    assert_scaled_by_training_rows(rows, scaled_columns)

    for name in ("train", "validate", "test"):
        saved = case.saved(job, "prepared_properties", name)
        assert_same_rows(
            saved[["parcelid", "logerror"]],
            rows[rows.split == name][["parcelid", "logerror_scaled"]],
        )
    numeric = (
        case.saved(job, "prepared_properties", "train")
        .select_dtypes("number")
        .drop(columns="parcelid")
    )
    assert ((numeric >= 0) & (numeric <= 1)).all().all()
    assert set(case.saved(job, "prepared_properties", "scaling").column_name) == set(
        numeric.columns
    )


def test_prepare_shoppers(case):
    job = preparation.prepare_shoppers
    shoppers = case.query("FROM shoppers")
    q1, q3 = shoppers.annual_income.quantile([0.25, 0.75])
    measures = shoppers[SHOPPER_MEASURES]
    inliers = shoppers[
        ((measures > q1 - 1.5 * (q3 - q1)) & (measures < q3 + 1.5 * (q3 - q1))).all(
            axis=1
        )
    ]
    levels = sorted(inliers.gender.dropna().unique())[1:]
    expected = [
        (
            row.customer_id,
            row.age,
            row.annual_income,
            row.spending_score,
            [int(row.gender == level) for level in levels],
        )
        for row in inliers.itertuples()
    ]
    rows = case.run(job)
    assert_same_rows(rows[["customer_id", *SHOPPER_MEASURES, "gender_flags"]], expected)
    assert_train_share_sizes(rows.split)
    assert_scaled_by_training_rows(
        rows,
        dict(zip(SHOPPER_MEASURES, ("age_scaled", "income_scaled", "score_scaled"))),
    )

    train = case.saved(job, "prepared_shoppers", "train")
    assert [column.rstrip("_") for column in train.columns[4:]] == [
        f"gender_{level}" for level in levels
    ]
    assert set(train.customer_id) == set(rows.customer_id[rows.split == "train"])


def test_split_features_target(case):
    job = preparation.split_features_target
    rows = case.run(job)
    expected = case.query(
        "SELECT * REPLACE ((gender IS NOT DISTINCT FROM 'Male')::INT AS gender) FROM shoppers"
    )
    assert_same_rows(rows.drop(columns="split"), expected)
    assert_holdout_sizes(rows.split)
    assert_same_rows(
        case.saved(job, "shopper_sets", "train"),
        rows[rows.split == "train"].drop(columns="split"),
    )
    for name in ("train", "validate", "test"):
        split_rows = rows[rows.split == name]
        features = split_rows[["customer_id", "is_male", "age", "annual_income"]]
        assert_same_rows(case.saved(job, "shopper_sets", f"{name}_features"), features)
        assert_same_rows(
            case.saved(job, "shopper_sets", f"{name}_target"),
            split_rows[["customer_id", "spending_score"]],
        )


def test_split_by_holdout(case):
    rows = case.run(preparation.split_by_holdout)
    assert_same_rows(rows.drop(columns="split"), case.query(SALES_SQL))
    assert_holdout_sizes(rows.split)


def test_split_by_train_share(case):
    rows = case.run(preparation.split_by_train_share)
    assert_same_rows(rows.drop(columns="split"), case.query("FROM shoppers"))
    assert_train_share_sizes(rows.split)


def test_sample_rows(case):
    rows, shoppers = case.run(inspection.sample_rows), case.query("FROM shoppers")
    assert sorted(rows.draw_no) == list(range(1, min(15, len(shoppers)) + 1))
    assert_same_rows(
        rows.drop(columns="draw_no"),
        shoppers[shoppers.customer_id.isin(rows.customer_id)],
    )


def test_swarm_points(case):
    parcels = case.query("FROM properties_2017").dropna(subset=["fips", AREA])
    parcels["has_pool"] = (parcels.poolcnt > 0).astype(int)
    parcels["n_group"] = parcels.groupby(["fips", "has_pool"]).parcelid.transform(
        "size"
    )
    parcels["overall_mean"] = parcels[AREA].mean()
    rows = case.run(charts.swarm_points)
    points = rows.drop(columns="draw_no")
    assert_same_rows(
        points, parcels[parcels.parcelid.isin(rows.parcelid)][points.columns]
    )
    sample_sizes = parcels.groupby(["fips", "has_pool"]).size().clip(upper=200)
    expected_draws = [
        (*group, draw_no)
        for group, size in sample_sizes.items()
        for draw_no in range(1, size + 1)
    ]
    assert_same_rows(rows[["fips", "has_pool", "draw_no"]], expected_draws)


@pytest.mark.parametrize(
    "job",
    [
        preparation.prepare_properties,
        preparation.prepare_shoppers,
        preparation.split_features_target,
        preparation.split_by_holdout,
        inspection.sample_rows,
        charts.swarm_points,
        segments.score_holdout_segments,
        segments.compare_cluster_counts,
    ],
)
def test_seeded_jobs_ignore_row_order_and_file_layout(job, runs):
    assert_same_rows(
        runs.cases["awkward"].run(job), runs.cases["awkward_at_tight_limits"].run(job)
    )


def test_dummy_encode_saves_all_property_columns_and_indicators(case):
    result = case.run(preparation.dummy_encode).sort_values("parcelid")
    saved = case.saved(
        preparation.dummy_encode, "encoded_land_use", "properties"
    ).sort_values("parcelid")
    parcels = case.query(PROPERTIES_SQL)
    assert list(saved.columns[:44]) == list(parcels.columns)
    assert_same_rows(saved.iloc[:, :44], parcels)
    assert saved.iloc[:, 44:].to_numpy().tolist() == [
        list(indicators) for indicators in result.indicators
    ]


def test_min_max_scale_saves_training_county_ranges(case):
    train = case.query(f"FROM ({PROPERTIES_SQL}) WHERE fips = 6037")
    saved = case.saved(preparation.min_max_scale, "min_max_scaling", "scaling")
    ranges = [
        (name, train[name].min(), train[name].max())
        for name in case.run(preparation.min_max_scale).columns[2:]
    ]
    assert_same_rows(
        saved[["column_name", "min_value", "max_value"]], pd.DataFrame(ranges)
    )


def test_standard_scale_saves_unit_scale_for_constant_column(case):
    saved = case.saved(
        preparation.standard_scale, "standard_scaling", "scaling"
    ).set_index("column_name")
    assert saved.scale["assessmentyear"] == 1


def test_segment_measurements_saves_model_consistent_with_labels(case):
    job = segments.segment_measurements
    sizes = (
        case.run(job)
        .groupby(["cluster", "center_sepal_width", "center_petal_width"])
        .size()
        .reset_index(name="n")
    )
    centers = case.saved(job, "flower_segments", "centers")
    assert_same_rows(
        sizes,
        [
            (f"cluster_{row.cluster}", *row.center, row.n)
            for row in centers.itertuples()
        ],
    )
    assert case.saved(job, "flower_segments", "scatter_counts").n.sum() == sizes.n.sum()
