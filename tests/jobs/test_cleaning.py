"""Tests for iterative outlier trimming and the tables written by the cleaning and profiling jobs."""

from siftframe.plans import homes, profiles, repairs
from siftframe.plans.acquisition import ACQUIRE_PROPERTIES_SQL, CACHED_PROPERTY_LOAD_SQL
from siftframe.plans.inputs import PROPERTIES_SQL, SHOPPER_MEASURES, TAX_VALUE
from tests.cleaning_by_hand import clean_with_pandas
from tests.comparing import assert_same_rows


def test_repeated_outlier_trim(case):
    values = case.query(PROPERTIES_SQL)[TAX_VALUE].dropna()
    expected = []
    while len(values):
        q1, q3 = values.quantile([0.25, 0.75])
        lower = q1 - 1.5 * (q3 - q1)
        upper = q3 + 1.5 * (q3 - q1)
        inliers = values[values.between(lower, upper, "neither")]
        expected.append((len(expected) + 1, len(values), len(inliers), lower, upper))
        if len(inliers) == len(values):
            break
        values = inliers
    assert_same_rows(case.run(repairs.repeated_outlier_trim), expected)


def test_drop_sparse_saves_retained_rows_unchanged(case):
    properties_df = case.query(PROPERTIES_SQL)
    dense_df = properties_df.loc[
        :, properties_df.count() >= round(0.5 * len(properties_df))
    ]
    expected_df = dense_df[dense_df.count(axis=1) >= round(0.7 * dense_df.shape[1])]
    saved_df = case.saved(repairs.drop_sparse, "dense_properties", "properties")
    assert list(saved_df.columns) == list(expected_df.columns)
    assert_same_rows(saved_df, expected_df)


def test_clean_properties_saves_only_retained_columns(case):
    result_df = case.run(homes.clean_properties)
    saved_df = case.saved(homes.clean_properties, "clean_properties", "homes")
    assert len(saved_df) == len(result_df) and saved_df.notna().all().all()
    assert not set(saved_df.columns) & set(homes.UNNEEDED_COLUMNS)
    assert result_df.drop(columns=saved_df.columns, errors="ignore").isna().all().all()


def test_clean_properties_matches_pandas_reference(case):
    expected_df, *_ = clean_with_pandas(case.query(CACHED_PROPERTY_LOAD_SQL))
    saved_df = case.saved(homes.clean_properties, "clean_properties", "homes")
    assert list(saved_df.columns) == list(expected_df.columns)
    assert_same_rows(saved_df, expected_df)


def test_clean_properties_supports_custom_thresholds_and_cache_refresh(
    spark, awkward_dir, tmp_path
):
    default_df = homes.clean_properties(spark, awkward_dir, tmp_path)
    strict_df = homes.clean_properties(
        spark, awkward_dir, tmp_path, refresh=True, column_share=0, row_share=1
    )
    assert (
        default_df.count() > strict_df.count()
        and len(list((tmp_path / "acquired_properties").iterdir())) == 2
    )


def test_profile_properties_saves_counts_of_all_rows(case):
    def read_saved_table(table_name: str):
        return case.saved(profiles.profile_properties, "property_profile", table_name)

    acquired_df = case.query(ACQUIRE_PROPERTIES_SQL)
    non_null_counts = acquired_df.count()[lambda counts: counts > 0]
    value_count_totals = read_saved_table("value_counts").groupby("column_name").n.sum()
    assert (
        value_count_totals.to_dict()
        == non_null_counts.drop(["parcelid", "id"], errors="ignore").to_dict()
    )
    histogram_totals = read_saved_table("histograms").groupby("measure").n.sum()
    assert (
        histogram_totals.to_dict()
        == non_null_counts.filter(profiles.HEADLINE_MEASURES).to_dict()
    )
    rows_by_null_count = acquired_df.isna().sum(axis=1).value_counts()
    assert_same_rows(
        read_saved_table("missing_by_row")[["n_columns_missing", "n_rows"]],
        rows_by_null_count.items(),
    )


def test_profile_shoppers_saves_counts_of_all_rows(case):
    job = profiles.profile_shoppers
    gender_counts_df = case.query(
        "SELECT gender, count(*) FROM shoppers GROUP BY gender"
    )
    assert_same_rows(
        case.saved(job, "shopper_profile", "gender_counts"), gender_counts_df
    )
    non_null_counts = case.query("FROM shoppers")[SHOPPER_MEASURES].count()
    bin_stats_df = (
        case.saved(job, "shopper_profile", "histograms")
        .groupby("measure")
        .n.agg(["size", "sum"])
        .reset_index()
    )
    assert_same_rows(
        bin_stats_df, [(measure, 20, n) for measure, n in non_null_counts.items() if n]
    )


def test_saved_copy_overview(case):
    acquired_df = case.query(CACHED_PROPERTY_LOAD_SQL)
    overview_df = case.run(profiles.saved_copy_overview).set_index("column_name")
    assert overview_df.n_present.to_dict() == acquired_df.count().to_dict()
    expected_types = {
        "parcelid": "bigint",
        "logerror": "double",
        "transactiondate": "date",
        "hashottuborspa": "boolean",
    }
    assert (
        acquired_df.empty
        or overview_df.data_type[list(expected_types)].to_dict() == expected_types
    )
