"""Hypothesis tests for associations between property features and logerror, over all sales matched to a parcel."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from siftframe.operators.reshaping import with_expressions
from siftframe.operators.significance import (
    chi_square,
    group_t_tests,
    mann_whitney,
    spearman,
    spearman_pairs,
)
from siftframe.plans.inputs import (
    AREA,
    HAS_POOL_EXPR,
    LOT,
    TAX_VALUE,
    load_properties,
    load_sold_properties,
    materialize_sold_properties,
    with_error_class,
)
from siftframe.runtime.workspace import materialize

COUNTY_CODES = (6037, 6059, 6111)


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the pool, fireplace and tax delinquency flags for independence from the error sign and error class."""
    flag_exprs = {
        "has_pool": HAS_POOL_EXPR,
        "has_fireplace": "IF(fireplacecnt > 0, 1, 0)",
        "tax_delinquent": "IF(taxdelinquencyflag = 'Y', 1, 0)",
    }
    sales = with_error_class(
        load_sold_properties(
            spark, data_dir, ["poolcnt", "fireplacecnt", "taxdelinquencyflag"]
        )
    )
    flagged_df = with_expressions(sales, {**flag_exprs, "error_sign": "logerror > 0"})
    results = chi_square(flagged_df, list(flag_exprs), ["error_sign", "error_class"])
    return results.selectExpr(
        "variable AS flag", "target", "n", "chi2", "CAST(dof AS INT) AS dof", "p_value"
    )


def bathroom_error_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two-sided and one-sided Mann-Whitney U tests on logerror: homes with up to four bathrooms vs. the rest."""
    sales = load_sold_properties(spark, data_dir, ["bathroomcnt"])
    flagged_df = materialize(
        sales.selectExpr("logerror", "bathroomcnt > 4 AS many_bathrooms")
    )
    results = mann_whitney(
        flagged_df, ["many_bathrooms"], "logerror", ["two-sided", "less", "greater"]
    )
    return results.select("alternative", "n1", "n2", "u", "p_value")


def county_error_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether logerror differs between counties, using pairwise Mann-Whitney U tests."""
    pair_exprs = {
        f"{a} {b}": f"CASE fips WHEN {a} THEN 0 WHEN {b} THEN 1 END"
        for a, b in combinations(COUNTY_CODES, 2)
    }
    sales = materialize(load_sold_properties(spark, data_dir, ["fips"]))
    results = mann_whitney(
        with_expressions(sales, pair_exprs), list(pair_exprs), "logerror"
    )
    fips_exprs = [
        f"CAST(split_part(variable, ' ', {i}) AS INT) AS fips{i}" for i in (1, 2)
    ]
    return results.selectExpr(*fips_exprs, "n1", "n2", "mean1", "mean2", "u", "p_value")


def spearman_error_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the Spearman rank correlation of logerror with tax value, area, bedroom count and year built."""
    measures = [TAX_VALUE, AREA, "bedroomcnt", "yearbuilt"]
    sales = materialize_sold_properties(spark, data_dir, measures)
    return spearman(sales, measures, "logerror").withColumnRenamed(
        "variable", "measure"
    )


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman correlations of six property measures to find redundant features before clustering."""
    measures = ["bathroomcnt", "bedroomcnt", AREA, LOT, TAX_VALUE, "yearbuilt"]
    return spearman_pairs(load_properties(spark, data_dir), measures)


def zip_error_ttests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run t-tests to find zip codes whose mean logerror is significantly above or below the overall mean."""
    sales = load_sold_properties(spark, data_dir, ["regionidzip"])
    return group_t_tests(sales, "logerror", ["regionidzip"]).withColumnRenamed(
        "mean", "mean_logerror"
    )
