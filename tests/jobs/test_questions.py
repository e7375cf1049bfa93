"""Compare the hypothesis test and report jobs with brute-force reference implementations."""

import math
from itertools import combinations

import pandas as pd

from siftframe.plans import exploration, questions
from siftframe.plans.homes import CLEAN_PROPERTIES_SQL
from siftframe.plans.inputs import (
    AREA,
    ERROR_CLASS_SQL,
    LOT,
    SOLD_PROPERTIES_SQL,
    TAX_VALUE,
)
from tests import brute_force
from tests.comparing import assert_same_rows

SALES_FROM_CLAUSE = f"FROM ({SOLD_PROPERTIES_SQL}) WHERE logerror IS NOT NULL"
CLASSIFIED_HOMES_SQL = (
    f"SELECT *, {ERROR_CLASS_SQL} AS error_class FROM ({CLEAN_PROPERTIES_SQL})"
)
SCORED_SHOPPERS_SQL = """
SELECT *, CASE WHEN spending_score < 34 THEN 'low' WHEN spending_score > 66 THEN 'high' ELSE 'middle' END AS score_class
FROM shoppers WHERE spending_score IS NOT NULL
"""


def test_chi_square_tests(case):
    sales = case.query(SALES_FROM_CLAUSE)
    flags = {
        "has_pool": sales.poolcnt > 0,
        "has_fireplace": sales.fireplacecnt > 0,
        "tax_delinquent": sales.taxdelinquencyflag == "Y",
    }
    targets = {"error_sign": sales.logerror > 0, "error_class": sales.error_class}
    expected = [
        (flag, target, *brute_force.chi_square(flags[flag], targets[target]))
        for flag in flags
        for target in targets
        if len(sales)
    ]
    assert_same_rows(case.run(questions.chi_square_tests), expected)


def test_bathroom_error_test(case):
    sales = case.query(SALES_FROM_CLAUSE)
    few_bath_errors = sales.logerror[sales.bathroomcnt <= 4]
    many_bath_errors = sales.logerror[sales.bathroomcnt > 4]
    expected = [
        (
            alternative,
            len(few_bath_errors),
            len(many_bath_errors),
            *brute_force.mann_whitney(few_bath_errors, many_bath_errors, alternative),
        )
        for alternative in ("two-sided", "less", "greater")
    ]
    assert_same_rows(case.run(questions.bathroom_error_test), expected)


def test_county_error_tests(case):
    sales = case.query(SALES_FROM_CLAUSE)
    expected = []
    for counties in combinations((6037, 6059, 6111), 2):
        samples = [sales.logerror[sales.fips == county] for county in counties]
        means = [sample.mean() if len(sample) else None for sample in samples]
        expected.append(
            (*counties, *map(len, samples), *means, *brute_force.mann_whitney(*samples))
        )
    assert_same_rows(case.run(questions.county_error_tests), expected)


def test_spearman_error_tests(case):
    sales = case.query(SALES_FROM_CLAUSE)
    measures = [TAX_VALUE, AREA, "bedroomcnt", "yearbuilt"]
    expected = [
        (measure, *brute_force.spearman(sales[measure], sales.logerror))
        for measure in measures
    ]
    assert_same_rows(case.run(questions.spearman_error_tests), expected)


def test_spearman_matrix(case):
    measures = ["bathroomcnt", "bedroomcnt", AREA, LOT, TAX_VALUE, "yearbuilt"]
    parcels = case.query("FROM properties_2017")[measures].dropna()
    expected = [
        (a, b, *brute_force.spearman(parcels[a], parcels[b]))
        for a, b in combinations(measures, 2)
    ]
    assert_same_rows(case.run(questions.spearman_matrix), expected)


def test_zip_error_ttests(case):
    sales = case.query(SALES_FROM_CLAUSE)
    overall_mean = sales.logerror.mean()
    expected = []
    for zip_id, errors in sales.groupby("regionidzip").logerror:
        t = p_value = None
        if errors.nunique() > 1:
            t = (errors.mean() - overall_mean) / (errors.std() / math.sqrt(len(errors)))
            p_value = brute_force.student_t_two_sided_p_value(t, len(errors) - 1)
        outcome = (
            "not_significant"
            if p_value is None or p_value >= 0.05
            else "higher" if t > 0 else "lower"
        )
        expected.append(
            (int(zip_id), len(errors), errors.mean(), overall_mean, t, p_value, outcome)
        )
    assert_same_rows(case.run(questions.zip_error_ttests), expected)


def test_flag_vs_target_report(case):
    shoppers = case.query(f"{SCORED_SHOPPERS_SQL} AND gender IN ('Female', 'Male')")
    is_male = shoppers.gender == "Male"

    def summarize_flags(flags: pd.Series) -> tuple:
        return (
            (~flags).sum(),
            flags.sum(),
            flags.mean(),
            len(flags) * (~is_male).mean(),
            len(flags) * is_male.mean(),
        )

    expected = [
        (name, *summarize_flags(flags), *[None] * 5)
        for name, flags in is_male.groupby(shoppers.score_class)
    ]
    if len(shoppers):
        chi_square = brute_force.chi_square(is_male, shoppers.score_class)[1:]
        mann_whitney = brute_force.mann_whitney(
            shoppers.spending_score[~is_male], shoppers.spending_score[is_male]
        )
        expected.append(("All", *summarize_flags(is_male), *chi_square, *mann_whitney))
    assert_same_rows(case.run(exploration.flag_vs_target_report), expected)


def test_measure_vs_target_report(case):
    job = exploration.measure_vs_target_report
    shoppers = case.query(f"{SCORED_SHOPPERS_SQL} AND annual_income IS NOT NULL")
    _, rho, p_value = brute_force.spearman(
        shoppers.annual_income, shoppers.spending_score
    )
    overall_stats = (shoppers.annual_income.mean(), rho, p_value)
    income_by_class = shoppers.groupby("score_class").annual_income
    assert_same_rows(
        case.run(job),
        [
            (name, *incomes.describe(), *overall_stats)
            for name, incomes in income_by_class
        ],
    )

    swarm_points = case.saved(job, "measure_vs_target_report", "swarm_points")
    assert (
        swarm_points.groupby("score_class").size().to_dict()
        == income_by_class.size().clip(upper=200).to_dict()
    )
    assert case.saved(job, "measure_vs_target_report", "scatter_counts").n.sum() == len(
        shoppers
    )
    quartiles = case.saved(job, "measure_vs_target_report", "letter_values").query(
        "depth == 1"
    )
    assert_same_rows(
        quartiles[["score_class", "lower_value"]],
        income_by_class.quantile(0.25).items(),
    )


def test_bivariate_report(case):
    job = exploration.bivariate_report
    homes = case.query(CLASSIFIED_HOMES_SQL)
    flags = {
        "many_bathrooms": homes.bathroomcnt > 4,
        "largest_county": homes.fips == 6037,
        "no_heating": homes.heatingorsystemdesc == "None",
    }
    measures = [AREA, LOT, TAX_VALUE, "yearbuilt"]
    expected = [
        (measure, "spearman", *brute_force.spearman(homes[measure], homes.logerror))
        for measure in measures
    ]
    for name, flag in flags.items():
        chi_square = mann_whitney = (None, None)
        if flag.nunique() == 2:
            chi_square = brute_force.chi_square(flag, homes.error_class)[1::2]
            mann_whitney = brute_force.mann_whitney(
                homes.logerror[~flag], homes.logerror[flag]
            )
        expected += [
            (name, "chi_square", len(homes), *chi_square),
            (name, "mann_whitney", len(homes), *mann_whitney),
        ]
    assert_same_rows(case.run(job), expected)

    totals = case.saved(job, "bivariate_report", "flag_counts").query(
        "error_class == 'All'"
    )
    assert_same_rows(
        totals[["variable", "rate"]],
        [(name, flag.mean()) for name, flag in flags.items() if len(flag)],
    )
    statistics = case.saved(job, "bivariate_report", "statistics")
    medians = homes.groupby("error_class")[measures].median().stack()
    assert_same_rows(
        statistics[["error_class", "measure", "median"]],
        medians.reset_index(name="median"),
    )
    assert case.saved(job, "bivariate_report", "scatter_counts").n.sum() == len(
        measures
    ) * len(homes)


def test_multivariate_report_builds_all_charts_from_same_rows(case):
    def read_saved(table: str) -> pd.DataFrame:
        return case.saved(exploration.multivariate_report, "multivariate_report", table)

    homes = case.query(
        f"SELECT *, (bathroomcnt > 4)::INT AS many_bathrooms FROM ({CLASSIFIED_HOMES_SQL})"
    )
    assert (
        len(read_saved("swarm_points"))
        == 3
        * homes.groupby(["error_class", "many_bathrooms"]).size().clip(0, 200).sum()
    )
    assert read_saved("pair_counts").n.sum() == 6 * len(homes)
    assert read_saved("letter_values").query("depth == 1").n.sum() == 3 * len(homes)

    unpivoted = homes.melt(
        ["error_class", "many_bathrooms"], [AREA, LOT, TAX_VALUE], "measure"
    )
    for table, keys in {
        "violins": ["error_class", "many_bathrooms"],
        "class_densities": ["error_class"],
    }.items():
        expected = [
            (*group, grid_no, *point)
            for group, values in unpivoted.groupby(["measure", *keys]).value
            if values.nunique() > 1
            for grid_no, point in enumerate(
                brute_force.gaussian_kde_curve(values.to_numpy())
            )
        ]
        assert_same_rows(read_saved(table).drop(columns=["n", "bandwidth"]), expected)
