"""Hypothesis tests over whole tables. Each operator tests many variables at once and returns one row per test.

Each test uses only the rows where both of its variables are present, and reports that sample size.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from siftframe.functions import sql
from siftframe.functions.columns import unique_column_name
from siftframe.functions.literals import create_literal_df
from siftframe.functions.tails import chi_square_tail, normal_tail, student_t_two_sided
from siftframe.operators.filters import drop_incomplete_rows
from siftframe.operators.joins import broadcast_or_salted_join
from siftframe.operators.ranks import with_mid_ranks
from siftframe.operators.reshaping import (
    aggregate,
    with_expressions,
    melt_as_text,
    melt_numbered,
    project,
    select_columns,
)
from siftframe.runtime.workspace import materialize, materialize_with_metrics

# Deviation of U from its mean in the direction of each alternative hypothesis about the first sample.
MANN_WHITNEY_EXCESS = {
    "two-sided": "abs(u - _mean_u)",
    "less": "_mean_u - u",
    "greater": "u - _mean_u",
}


def chi_square(
    df: DataFrame, variables: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Run Pearson's chi-square test of independence for each variable and target, returning n, chi2, dof and p_value.

    Yates' continuity correction is applied when dof is 1. When dof is 0, chi2 is 0 and p_value is 1. Empty cells of
    the contingency table are never materialized: each contributes its expected count to chi2, and those sum to n
    minus the expected counts of the non-empty cells.
    """
    pairs = melt_as_text(df, targets, variables, "variable", "_row")
    pairs = melt_as_text(pairs, ["variable", "_row"], targets, "target", "_column")
    test_keys = ["variable", "target"]
    counts = materialize_with_metrics(
        aggregate(
            drop_incomplete_rows(pairs, ["_row", "_column"]),
            [*test_keys, "_row", "_column"],
            {"_n": "count(*)"},
        )
    )

    cells = counts.table
    for total_col, keys in {
        "_row_total": [*test_keys, "_row"],
        "_column_total": [*test_keys, "_column"],
        "n": test_keys,
    }.items():
        cells = broadcast_or_salted_join(
            cells,
            aggregate(counts.table, keys, {total_col: "sum(_n)"}),
            keys,
            counts.n_bytes,
        )
    sums = aggregate(
        with_expressions(
            cells, {"_expected": "CAST(_row_total AS DOUBLE) * _column_total / n"}
        ),
        [*test_keys, "n"],
        {
            "_rows": "CAST(round(sum(_n / _row_total)) AS BIGINT)",
            "_columns": "CAST(round(sum(_n / _column_total)) AS BIGINT)",
            "_occupied": "count(*)",
            "_occupied_part": "sum(pow(_n - _expected, 2) / _expected)",
            "_empty_part": "n - sum(_expected)",
            # In a 2x2 table, all four cells have the same absolute deviation from their expected counts.
            "_corrected": "pow(greatest(max(abs(_n - _expected)) - 0.5D, 0), 2)"
            " * n * sum(_n / pow(_row_total, 2)) * sum(_n / pow(_column_total, 2))",
        },
    )
    chi2 = (
        "CASE dof WHEN 0 THEN 0D WHEN 1 THEN _corrected"
        " ELSE _occupied_part + IF(_occupied < _rows * _columns, _empty_part, 0) END"
    )
    return (
        sums.selectExpr("*", "(_rows - 1) * (_columns - 1) AS dof")
        .selectExpr(*test_keys, "n", f"{chi2} AS chi2", "dof")
        .selectExpr("*", f"{chi_square_tail('chi2', 'dof')} AS p_value")
    )


def flag_chi_square(rates: DataFrame, target: str) -> DataFrame:
    """Compute :func:`chi_square` for 0/1 flags against ``target``, from ``flag_rates`` output without total rows."""
    deviation = "abs(n_flag1 - expected_flag1)"
    weight = "(try_divide(1, expected_flag0) + try_divide(1, expected_flag1))"
    aggregations = {
        "n": "sum(n)",
        "dof": "IF(max(n_flag0) > 0 AND max(n_flag1) > 0, count(*) - 1, 0)",
        "_plain": f"sum(pow({deviation}, 2) * {weight})",
        "_corrected": f"sum(pow(greatest({deviation} - 0.5D, 0), 2) * {weight})",
    }
    chi2 = "CASE dof WHEN 0 THEN 0D WHEN 1 THEN _corrected ELSE _plain END"
    return (
        aggregate(rates, ["variable"], aggregations)
        .selectExpr(
            "variable", f"{sql.text(target)} AS target", "n", f"{chi2} AS chi2", "dof"
        )
        .selectExpr("*", f"{chi_square_tail('chi2', 'dof')} AS p_value")
    )


def mann_whitney(
    df: DataFrame,
    flags: Sequence[str],
    target: str,
    alternatives: Sequence[str] = ("two-sided",),
    target_rank: str | None = None,
) -> DataFrame:
    """Run a Mann-Whitney U test on the target for each flag and alternative. Sample 1 has flag 0, sample 2 has flag 1.

    Returns n1, n2, mean1, mean2, ``u`` (the number of pairs in which sample 1 is larger, with ties counting half) and
    p_value from the normal approximation with tie and continuity corrections. u and p_value are null if a sample is
    empty, and p_value is null if the target is constant. ``target_rank`` optionally names a rank column from
    :func:`precompute_target_rank`.
    """
    unknown = set(alternatives) - set(MANN_WHITNEY_EXCESS)
    if unknown:
        raise ValueError(
            f"Unknown alternatives {sorted(unknown)}; choose from {list(MANN_WHITNEY_EXCESS)}."
        )
    pairs = _pair_with_target(df, flags, target, target_rank).filter("_x IN (0, 1)")
    sample_stats = _aggregate_per_variable(
        (
            pairs
            if target_rank
            else with_mid_ranks(pairs, {"_y": "_y_rank"}, ["_variable"])
        ),
        flags,
        {
            "n1": "count_if(_x = 0)",
            "n2": "count_if(_x = 1)",
            "mean1": "avg(IF(_x = 0, _y, NULL))",
            "mean2": "avg(IF(_x = 1, _y, NULL))",
            "_rank_sum": "sum(IF(_x = 0, _y_rank, NULL))",
            "_rank_variance": sql.stable_dispersion("var_samp", "_y_rank"),
        },
    )
    # The variance of the mid-ranks already includes the tie correction.
    statistics = with_expressions(
        sample_stats,
        {
            "u": "IF(n2 > 0, _rank_sum - n1 * (n1 + 1D) / 2, NULL)",
            "_mean_u": "n1 * (n2 / 2)",
            "_sigma": "sqrt(n1 * try_divide(n2, n1 + n2) * _rank_variance)",
        },
    )
    test_structs = ", ".join(
        f"struct('{name}' AS alternative, try_divide({MANN_WHITNEY_EXCESS[name]} - 0.5D, _sigma) AS _z)"
        for name in alternatives
    )
    p_value = f"IF(alternative = 'two-sided', IF(_z <= 0, 1D, 2 * {normal_tail('_z')}), {normal_tail('_z')})"
    return statistics.selectExpr("*", f"inline(array({test_structs}))").selectExpr(
        "variable",
        "alternative",
        "n1",
        "n2",
        "mean1",
        "mean2",
        "u",
        f"{p_value} AS p_value",
    )


def spearman(
    df: DataFrame,
    measures: Sequence[str],
    target: str,
    max_error: float | None = None,
    target_rank: str | None = None,
) -> DataFrame:
    """Compute each measure's Spearman correlation with the target, returning variable, n, rho and a two-sided p_value.

    Both columns are ranked over the rows where both are present. rho and p_value are null for fewer than three rows
    or a constant column. ``target_rank`` optionally names a rank column from :func:`precompute_target_rank`.

    With ``max_error``, rho is approximated to within that error without shuffling rows. Treating a fraction s of the
    rows as tied rotates the rank vector by an angle of at most s, so each column gets half of the error budget.
    """
    tolerance = None if max_error is None else max_error / 2
    pairs = _pair_with_target(df, measures, target, target_rank)
    columns_to_rank = (
        {"_x": "_x_rank"} if target_rank else {"_x": "_x_rank", "_y": "_y_rank"}
    )
    ranked_df = with_mid_ranks(pairs, columns_to_rank, ["_variable"], tolerance)
    aggregations = {
        "n": "count(_x_rank)",
        "rho": _rank_correlation("_x_rank", "_y_rank"),
    }
    return _with_correlation_test(
        _aggregate_per_variable(ranked_df, measures, aggregations)
    )


def precompute_target_rank(
    df: DataFrame, flags: Sequence[str], measures: Sequence[str], target: str
) -> tuple[DataFrame, str | None]:
    """Rank the target once for several tests that use the same rows. Return the DataFrame and the rank column name.

    If a variable is only partly populated, its test needs separate ranks, so ``(df, None)`` is returned instead.
    """
    if len(flags) + len(measures) < 2:
        return df, None
    input_df = select_columns(
        drop_incomplete_rows(df, [target]),
        list(dict.fromkeys([target, *flags, *measures])),
    )
    valid_conditions = [f"{sql.number(df, flag)} IN (0, 1)" for flag in flags] + [
        sql.is_not_missing(df, name) for name in measures
    ]
    n_rows, *valid_counts = input_df.selectExpr(
        "count(*)", *[f"count_if({condition})" for condition in valid_conditions]
    ).first()
    if set(valid_counts) - {0, n_rows}:
        return df, None
    rank_col = unique_column_name(input_df, "target_rank")
    return materialize(with_mid_ranks(input_df, {target: rank_col})), rank_col


def spearman_pairs(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute pairwise Spearman correlations over the rows where all measures are present, ranking each only once."""
    complete_df = project(
        drop_incomplete_rows(df, measures),
        {f"_x{i}": sql.name(name) for i, name in enumerate(measures)},
    )
    ranked_df = with_mid_ranks(
        complete_df, {column: f"{column}_rank" for column in complete_df.columns}
    )
    pair_structs = ", ".join(
        f"struct({sql.text(a)} AS measure_a, {sql.text(b)} AS measure_b, count(*) AS n,"
        f" {_rank_correlation(f'_x{i}_rank', f'_x{j}_rank')} AS rho)"
        for (i, a), (j, b) in combinations(enumerate(measures), 2)
    )
    return _with_correlation_test(
        ranked_df.selectExpr(f"array({pair_structs}) AS pairs").selectExpr(
            "inline(pairs)"
        )
    )


def group_t_tests(
    df: DataFrame, measure: str, by: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Run a one-sample t-test of each group's mean against the overall mean.

    Returns n, mean, overall_mean, t_statistic, p_value and verdict. The verdict is 'higher' or 'lower' if the
    two-sided p_value is below ``alpha``, otherwise 'not_significant'; no multiple-testing correction is applied. Rows
    with a missing group key count towards the overall mean. t_statistic is null for a group with constant values.
    """
    value = sql.number(df, measure)
    mean = f"IF(min({value}) = max({value}), min({value}), avg({value}))"
    aggregations = {
        "n": "count(*)",
        "mean": mean,
        "_std": sql.stable_dispersion("stddev_samp", value),
    }
    group_stats = materialize_with_metrics(
        aggregate(drop_incomplete_rows(df, [measure]), by, aggregations),
        overall="sum(n * mean) / sum(n)",
    )
    overall_mean = sql.double(group_stats.figures["overall"])
    verdict = f"IF(p_value < {sql.double(alpha)}, IF(t_statistic > 0, 'higher', 'lower'), 'not_significant')"
    return (
        drop_incomplete_rows(group_stats.table, by)
        .selectExpr(
            *sql.names(by),
            "n",
            "mean",
            f"{overall_mean} AS overall_mean",
            f"try_divide(mean - {overall_mean}, _std / sqrt(n)) AS t_statistic",
        )
        .selectExpr("*", f"{student_t_two_sided('t_statistic', 'n - 1')} AS p_value")
        .selectExpr("*", f"{verdict} AS verdict")
    )


def _pair_with_target(
    df: DataFrame, variables: Sequence[str], target: str, target_rank: str | None
) -> DataFrame:
    """Unpivot to complete pairs of variable value ``_x`` and target value ``_y``, with the index in ``_variable``."""
    target_exprs = {"_y": sql.number(df, target)} | (
        {"_y_rank": sql.name(target_rank)} if target_rank else {}
    )
    input_df = with_expressions(drop_incomplete_rows(df, [target]), target_exprs)
    return melt_numbered(
        input_df, list(target_exprs), variables, "_variable", "_x"
    ).filter("_x IS NOT NULL")


def _aggregate_per_variable(
    pairs: DataFrame, variables: Sequence[str], aggregations: Mapping[str, str]
) -> DataFrame:
    """Aggregate the pairs by variable. A null placeholder row ensures that variables without data still appear."""
    placeholder_rows = [{"_variable": index} for index in range(len(variables))]
    padded_df = pairs.unionByName(
        create_literal_df(pairs.sparkSession, placeholder_rows, "_variable SMALLINT"),
        True,
    )
    name_expr = f"{sql.label_at_index('_variable', variables)} AS variable"
    return aggregate(padded_df, ["_variable"], aggregations).selectExpr(
        name_expr, *aggregations
    )


def _rank_correlation(x: str, y: str) -> str:
    """Build the SQL aggregate that correlates two rank columns. Results within rounding error of 1 or -1 snap to it."""
    rho = f"try_divide(covar_pop({x}, {y}), sqrt({sql.stable_dispersion('var_pop', x)} * {sql.stable_dispersion('var_pop', y)}))"
    return f"CASE WHEN count({x}) < 3 THEN NULL WHEN abs({rho}) > 1 - 1e-13D THEN signum({rho}) ELSE {rho} END"


def _with_correlation_test(correlations: DataFrame) -> DataFrame:
    t = "rho * sqrt(try_divide(n - 2, (1 - rho) * (1 + rho)))"
    p_value = f"IF(abs(rho) = 1, 0D, {student_t_two_sided('_t', 'n - 2')})"
    return (
        correlations.selectExpr("*", f"{t} AS _t")
        .selectExpr("*", f"{p_value} AS p_value")
        .drop("_t")
    )
