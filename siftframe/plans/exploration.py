"""Exploratory reports on the cleaned homes and the shoppers. Each saves all of its tables and returns a summary."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siftframe.operators.classes import QuantileClasses
from siftframe.operators.encoding import binary_indicator
from siftframe.operators.filters import drop_incomplete_rows, filter_by_values
from siftframe.operators.reports import (
    ALL_CLASSES,
    Report,
    Target,
    report_to_long_table,
    explore_against_target,
    explore_alone,
    flag_report,
    explore_jointly,
    measure_report,
)
from siftframe.operators.reshaping import with_expressions
from siftframe.operators.splitting import (
    SPLIT,
    split_tables,
    materialize_by_split,
    with_split,
)
from siftframe.plans.acquisition import load_wide_properties, get_properties_cache
from siftframe.plans.homes import (
    CLEAN_PROPERTIES_SQL,
    CleaningRules,
    clean_homes,
    get_key_columns,
    load_homes,
    select_or_null,
)
from siftframe.plans.inputs import (
    AREA,
    ERROR_CLASS_SQL,
    LOT,
    PROPERTY_MEASURES,
    SALE_KEY,
    SHOPPERS,
    STATISTICS_SQL,
    TAX_VALUE,
    unpivot_sql,
    with_error_class,
    with_score_class,
)
from siftframe.runtime.concurrency import run_concurrently
from siftframe.runtime.workspace import resolve_output_path
from siftframe.sources.catalog import load_table
from siftframe.sources.versions import publish

HOME_CATEGORIES = ("county", "heatingorsystemdesc")
HOME_MEASURES = ("logerror", AREA, TAX_VALUE)
HOME_SIZES = [AREA, LOT, TAX_VALUE]
TESTED_MEASURES = (*HOME_SIZES, "yearbuilt")
FLAG_SOURCES = ["bathroomcnt", "fips", "heatingorsystemdesc"]
HOME_FLAGS = {
    "many_bathrooms": "CAST(bathroomcnt > 4 AS INT)",
    "largest_county": "CAST(fips = 6037 AS INT)",
    "no_heating": "CAST(heatingorsystemdesc = 'None' AS INT)",
}

ESTIMATE_ERROR = Target("logerror", "error_class")
ERROR_QUARTILE = Target("logerror", "error_quartile")
SPENDING = Target("spending_score", "score_class")


def _save_report(
    spark: SparkSession, output_dir: str | None, name: str, report: Report
) -> Report:
    """Save a report and return the saved tables, so that building a summary does not recompute them."""
    return publish(spark, resolve_output_path(spark, output_dir, name), report)


def univariate_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    categories: Sequence[str] = HOME_CATEGORIES,
    measures: Sequence[str] = HOME_MEASURES,
) -> DataFrame:
    """Profile the cleaned homes: frequencies per category, and statistics, a histogram and a box plot per measure."""
    homes = load_homes(spark, data_dir, [*categories, *measures])
    report = explore_alone(homes, categories, measures)
    return report_to_long_table(
        _save_report(spark, output_dir, "univariate_report", report)
    )


UNIVARIATE_REPORT_SQL = f"""
WITH homes AS MATERIALIZED ({CLEAN_PROPERTIES_SQL}),
classes AS (
    SELECT variable, label, count(*) AS n, n / sum(n) OVER (PARTITION BY variable) * 100 AS share
    FROM (UNPIVOT (SELECT {", ".join(HOME_CATEGORIES)} FROM homes) ON COLUMNS(*) INTO NAME variable VALUE label)
    GROUP BY variable, label
),
numbers AS (FROM ({unpivot_sql("homes", HOME_MEASURES)}) WHERE x IS NOT NULL),
described AS (SELECT measure, count(*) AS n, {STATISTICS_SQL} FROM numbers GROUP BY measure),
placed AS (
    SELECT measure, x, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside,
           IF(min_value = max_value, 5, least(floor((x - min_value) * 10 / (max_value - min_value)), 9)) AS bin
    FROM numbers JOIN described USING (measure)
)
SELECT variable, 'frequency' AS section, label, unnest(['count', 'percent']) AS statistic,
       unnest([n, round_even(share * 100, 0) / 100]) AS value
FROM classes
UNION ALL
SELECT measure, 'describe', '', unnest(['count', 'mean', 'std', 'min', 'q1', 'median', 'q3', 'max']),
       unnest([n, mean, std, min_value, q1, median, q3, max_value])
FROM described
UNION ALL
SELECT measure, 'histogram', unnest(range(10))::VARCHAR, 'count',
       unnest([{", ".join(f"count(*) FILTER (bin = {bin_index})" for bin_index in range(10))}])
FROM placed GROUP BY measure
UNION ALL
SELECT measure, 'box', '', unnest(['whisker_low', 'whisker_high', 'outliers']),
       unnest([min(x) FILTER (inside), max(x) FILTER (inside), count(*) FILTER (NOT inside)])
FROM placed GROUP BY measure
"""


def flag_vs_target_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analyze gender against spending: counts and rates per class, with both test results on the all-classes row."""
    shoppers = filter_by_values(
        load_table(spark, data_dir, SHOPPERS), "gender", ["Female", "Male"]
    )
    flagged = with_score_class(binary_indicator(shoppers, "gender", "Male", "is_male"))
    report = _save_report(
        spark,
        output_dir,
        "flag_vs_target_report",
        flag_report(flagged, ["is_male"], SPENDING),
    )

    # The U statistic is null unless both genders are present; when it is null, the inner join drops both tests.
    mann_whitney = (
        report["mann_whitney"]
        .filter("u IS NOT NULL")
        .selectExpr("variable", "u", "p_value AS u_p")
    )
    chi_square = report["chi_square"].selectExpr(
        "variable", "chi2", "CAST(dof AS INT) AS dof", "p_value AS chi2_p"
    )
    tests = with_expressions(
        chi_square.join(mann_whitney, "variable"), {"score_class": f"'{ALL_CLASSES}'"}
    )
    join_keys = ["variable", "score_class"]
    counts = report["flag_counts"].select(
        *join_keys, "n_flag0", "n_flag1", "rate", "expected_flag0", "expected_flag1"
    )
    return counts.join(tests, join_keys, "left").drop("variable")


def measure_vs_target_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analyze income against spending: statistics per class, the Spearman correlation and the chart tables."""
    shoppers = with_score_class(load_table(spark, data_dir, SHOPPERS))
    tables = measure_report(shoppers, ["customer_id"], ["annual_income"], SPENDING)
    report = _save_report(spark, output_dir, "measure_vs_target_report", tables)

    means = (
        report["letter_values"]
        .filter("depth = 1")
        .select("measure", "score_class", "overall_mean")
    )
    correlation = report["spearman"].selectExpr("variable AS measure", "rho", "p_value")
    return (
        report["statistics"]
        .join(means, ["measure", "score_class"])
        .join(correlation, "measure")
        .drop("measure")
    )


def bivariate_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    flags: Sequence[str] = tuple(HOME_FLAGS),
    measures: Sequence[str] = TESTED_MEASURES,
) -> DataFrame:
    """Analyze each flag and measure of the cleaned homes against the estimate error, and return all test results.

    The statistic and p-value are null for a test with fewer than three rows, or in which either variable is constant.
    """
    _validate_variables(flags, measures)
    homes = load_homes(spark, data_dir, [*SALE_KEY, *measures, *FLAG_SOURCES])
    flagged = with_expressions(with_error_class(homes), HOME_FLAGS)
    tables = explore_against_target(flagged, SALE_KEY, flags, measures, ESTIMATE_ERROR)
    return _combine_test_results(
        _save_report(spark, output_dir, "bivariate_report", tables)
    )


def explore_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 123,
    flags: Sequence[str] = tuple(HOME_FLAGS),
    measures: Sequence[str] = TESTED_MEASURES,
    column_share: float = CleaningRules.column_share,
    row_share: float = CleaningRules.row_share,
    refresh: bool = False,
) -> DataFrame:
    """Load, clean and split the homes, then analyze only the training set by estimate error quartile.

    Under ``training_set``, saves the splits and quartile cut points as ``sets``, plus the ``univariate``, ``bivariate``
    and ``multivariate`` reports; the last is grouped by the first flag. Reuses a cached CSV unless ``refresh`` is set.
    Returns one row of kind 'sale' per home, with its split and quartile, and one row of kind 'result' per test.
    """
    _validate_variables(flags, measures)
    wide_df = load_wide_properties(
        spark, data_dir, get_properties_cache(spark, output_dir), cached=not refresh
    )
    homes = clean_homes(
        wide_df, CleaningRules(column_share=column_share, row_share=row_share)
    )
    homes = materialize_by_split(with_split(homes, get_key_columns(homes), seed=seed))
    homes = select_or_null(homes, [*homes.columns, "logerror"])
    quartiles = QuantileClasses.fit(split_tables(homes).train, "logerror")
    binned_df = quartiles.transform(homes, ERROR_QUARTILE.classes)

    splits = split_tables(binned_df)
    train = select_or_null(
        splits.train, [*SALE_KEY, ERROR_QUARTILE.classes, *measures, *FLAG_SOURCES]
    )
    train = with_expressions(train, HOME_FLAGS)
    builders = {
        "sets": lambda: {**splits._asdict(), "cuts": quartiles.to_table(spark)},
        "univariate": lambda: explore_alone(train, flags, measures),
        "bivariate": lambda: explore_against_target(
            train, SALE_KEY, flags, measures, ERROR_QUARTILE
        ),
        "multivariate": lambda: explore_jointly(
            train, SALE_KEY, measures, ERROR_QUARTILE.classes, flags[0]
        ),
    }
    output_path = resolve_output_path(spark, output_dir, "training_set")

    def build_and_publish(name: str) -> Report:
        return publish(spark, f"{output_path}/{name}", builders[name]())

    published = run_concurrently(
        spark, {name: partial(build_and_publish, name) for name in builders}
    )
    sales = binned_df.selectExpr(
        "'sale' AS kind", *SALE_KEY, SPLIT, ERROR_QUARTILE.classes
    )
    return sales.unionByName(
        with_expressions(
            _combine_test_results(published["bivariate"]), {"kind": "'result'"}
        ),
        allowMissingColumns=True,
    )


def _validate_variables(flags: Sequence[str], measures: Sequence[str]) -> None:
    if (
        not flags
        or not measures
        or set(flags) - set(HOME_FLAGS)
        or set(measures) - set(PROPERTY_MEASURES)
    ):
        raise ValueError(
            f"Choose some flags from {list(HOME_FLAGS)} and some measures from {PROPERTY_MEASURES}."
        )


def _combine_test_results(report: Report) -> DataFrame:
    """Union the test results of a bivariate report into one row per variable and test."""

    def select_results(
        results: DataFrame, test_name: str, statistic_column: str, valid_condition: str
    ) -> DataFrame:
        return results.selectExpr(
            "variable",
            f"'{test_name}' AS test",
            "n",
            f"IF(n >= 3 AND {valid_condition}, {statistic_column}, NULL) AS statistic",
            f"IF(n >= 3 AND {valid_condition}, p_value, NULL) AS p_value",
        )

    mann_whitney = report["mann_whitney"].selectExpr("*", "n1 + n2 AS n")
    chi_square = mann_whitney.select("variable", "n").join(
        report["chi_square"].drop("n"), "variable", "left"
    )
    return (
        select_results(chi_square, "chi_square", "chi2", "dof > 0")
        .unionByName(
            select_results(mann_whitney, "mann_whitney", "u", "p_value IS NOT NULL")
        )
        .unionByName(
            select_results(report["spearman"], "spearman", "rho", "rho IS NOT NULL")
        )
    )


def multivariate_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analyze the size measures of the cleaned homes by error class and bathroom flag, and save all chart tables."""
    homes = drop_incomplete_rows(
        load_homes(spark, data_dir, [*SALE_KEY, *HOME_SIZES, "bathroomcnt"]),
        ["bathroomcnt"],
    )
    flagged = with_expressions(
        with_error_class(homes), {"many_bathrooms": HOME_FLAGS["many_bathrooms"]}
    )
    tables = explore_jointly(
        flagged, SALE_KEY, HOME_SIZES, "error_class", "many_bathrooms"
    )
    return _save_report(spark, output_dir, "multivariate_report", tables)[
        "statistics"
    ].selectExpr(
        "measure",
        "error_class",
        "many_bathrooms",
        "n",
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
        "bandwidth",
    )


MULTIVARIATE_REPORT_SQL = f"""
WITH homes AS MATERIALIZED (
    SELECT *, {ERROR_CLASS_SQL} AS error_class, (bathroomcnt > 4)::INT AS many_bathrooms FROM ({CLEAN_PROPERTIES_SQL})
    WHERE logerror IS NOT NULL AND bathroomcnt IS NOT NULL
)
SELECT * EXCLUDE (mean, std), std * pow(n, -0.2) AS bandwidth FROM (
    SELECT measure, error_class, many_bathrooms, count(*) AS n, {STATISTICS_SQL}
    FROM ({unpivot_sql("homes", HOME_SIZES, ["error_class", "many_bathrooms"])}) WHERE x IS NOT NULL GROUP BY ALL
)
"""
