"""Tests that jobs fit on training data only, without leakage from holdout or new data."""

import shutil

import numpy as np
import pandas as pd
import pytest

from siftframe.plans.acquisition import CACHED_PROPERTY_LOAD_SQL
from siftframe.plans.exploration import explore_training_set
from siftframe.plans.extracts import load_saved_copy, prepare_new_extract
from siftframe.plans.homes import CLEAN_PROPERTIES_SQL
from siftframe.plans.inputs import AREA, LOT, SALE_KEY, TAX_VALUE
from tests import brute_force
from tests.cleaning_by_hand import clean_with_pandas
from tests.comparing import assert_same_rows
from tests.jobs.test_preparation import assert_holdout_sizes

MEASURES = [AREA, LOT, TAX_VALUE, "yearbuilt"]


def test_explore_training_set_reports_on_training_rows_only(case):
    rows = case.run(explore_training_set)
    homes = case.query(CLEAN_PROPERTIES_SQL)
    sales = rows[rows.kind == "sale"]
    results = rows[rows.kind == "result"]
    assert (
        sales.iloc[:, 5:].isna().all().all() and results.iloc[:, 1:5].isna().all().all()
    )
    assert_same_rows(sales[SALE_KEY], homes[SALE_KEY])
    assert_holdout_sizes(sales.split)

    train = sales[sales.split == "train"].merge(homes, on=SALE_KEY)
    quartiles = train.logerror.quantile([0.25, 0.5, 0.75])
    assert sales.error_quartile.tolist() == [
        1 + (quartiles < error).sum() for error in sales.logerror
    ]
    flags = {
        "many_bathrooms": train.bathroomcnt > 4,
        "largest_county": train.fips == 6037,
        "no_heating": train.heatingorsystemdesc == "None",
    }
    expected = [
        (measure, "spearman", *brute_force.spearman(train[measure], train.logerror))
        for measure in MEASURES
    ]
    for name, flag in flags.items():
        chi_square = mann_whitney = (None, None)
        if flag.nunique() == 2:
            chi_square = brute_force.chi_square(flag, train.error_quartile)[1::2]
            mann_whitney = brute_force.mann_whitney(
                train.logerror[~flag], train.logerror[flag]
            )
        expected += [
            (name, "chi_square", len(train), *chi_square),
            (name, "mann_whitney", len(train), *mann_whitney),
        ]
    assert_same_rows(results.iloc[:, 5:], expected)

    def read_saved(subdir: str, table: str) -> pd.DataFrame:
        return case.saved(explore_training_set, f"training_set/{subdir}", table)

    assert_same_rows(
        read_saved("sets", "cuts")[["point", "cut"]], quartiles.reset_index()
    )
    for name in ("train", "validate", "test"):
        columns = [*SALE_KEY, "error_quartile"]
        assert_same_rows(
            sales[sales.split == name][columns], read_saved("sets", name)[columns]
        )
    assert read_saved("univariate", "frequencies").n.sum() == len(flags) * len(train)
    assert read_saved("univariate", "histograms").n.sum() == len(MEASURES) * len(train)
    assert read_saved("bivariate", "statistics").n.sum() == len(MEASURES) * len(train)
    assert read_saved("multivariate", "pair_counts").n.sum() == 10 * len(train)
    points = read_saved("multivariate", "swarm_points")
    assert len(points.merge(train, on=SALE_KEY)) == len(points)


def test_explore_training_set_accepts_custom_seed_and_variables(runs):
    case = runs.cases["awkward"]
    options = {"seed": 1, "flags": ["no_heating"], "measures": ["roomcnt"]}
    rows = (
        explore_training_set(case.spark, case.data_dir, **options).toArrow().to_pandas()
    )
    assert set(rows.variable.dropna()) == {"no_heating", "roomcnt"}
    joined = rows[rows.kind == "sale"].merge(
        case.run(explore_training_set), on=SALE_KEY
    )
    assert (joined.split_x != joined.split_y).any()
    with pytest.raises(ValueError, match="Choose some flags"):
        explore_training_set(case.spark, case.data_dir, flags=["no_such_flag"])


def test_prepare_new_extract_applies_preprocessing_fitted_on_history(case):
    history, _, retained_columns = clean_with_pandas(
        case.query(CACHED_PROPERTY_LOAD_SQL)
    )
    lines = case.run(load_saved_copy).set_index("line_id")
    prepared, dropped_at, _ = clean_with_pandas(
        lines[lines.status == "ok"], retained_columns
    )
    numeric = history.select_dtypes("number").drop(
        columns=["parcelid", "county"], errors="ignore"
    )
    prepared = prepared.assign(
        **(prepared[numeric.columns] - numeric.min())
        / (numeric.max() - numeric.min()).replace(0, 1)
    )

    expected = lines[["status"]].assign(
        dropped_at=dropped_at[dropped_at > 0], parcelid=lines.parcelid
    )
    expected.loc[dropped_at.index, "status"] = np.where(
        dropped_at > 0, "dropped", "ready"
    )
    expected = expected.join(
        prepared.reindex(columns=["county", "logerror", AREA, LOT, TAX_VALUE])
    )
    assert_same_rows(case.run(prepare_new_extract), expected.reset_index())
    assert_same_rows(
        case.saved(prepare_new_extract, "prepared_extract", "ready"),
        prepared.reset_index(),
    )

    quarantine = case.saved(prepare_new_extract, "prepared_extract", "quarantine")
    rejected_lines = (
        case.query("FROM saved_copy_lines")
        .set_index("line_id")
        .loc[lines.index.difference(prepared.index)]
    )
    assert_same_rows(quarantine[["line_id", "line"]], rejected_lines.reset_index())
    assert quarantine.reason.notna().all()


def test_prepare_new_extract_reuses_saved_fit_without_history(runs, tmp_path):
    case = runs.cases["awkward"]
    expected = case.result(prepare_new_extract).table
    shutil.copytree(
        case.output_dir / "prepare_new_extract" / "history_fit",
        tmp_path / "history_fit",
    )
    shutil.copy(case.data_dir / "saved_copy_lines.parquet", tmp_path)
    assert_same_rows(prepare_new_extract(case.spark, tmp_path, tmp_path), expected)
