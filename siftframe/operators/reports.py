"""Exploratory analysis reports. A report is a set of small named tables, each covering all of its variables.

A report scans its input several times, so pass a materialized table rather than a DataFrame with a long lineage.
The tables of a report are built concurrently.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from siftframe.functions import sql
from siftframe.operators.binning import histograms, pair_counts, scatter_counts
from siftframe.operators.contingency import Crosstab, format_flag_rates, count_flags
from siftframe.operators.distributions import (
    format_letter_values,
    box_plot_stats,
    kernel_densities,
    letter_value_summary,
    letter_value_table,
    scott_bandwidth,
    sample_swarm_points,
)
from siftframe.operators.filters import filter_by_values
from siftframe.operators.profiling import frequencies
from siftframe.operators.quantiles import format_description, describe
from siftframe.operators.reshaping import aggregate, with_expressions, project, stack
from siftframe.operators.significance import (
    flag_chi_square,
    mann_whitney,
    precompute_target_rank,
    spearman,
)
from siftframe.runtime.concurrency import run_concurrently
from siftframe.runtime.workspace import materialize

Report = dict[str, DataFrame]

ALL_CLASSES = "All"

# Maps the row label of each descriptive statistic to a SQL expression over the output of ``describe``.
STATISTIC_LABELS = {
    "count": "CAST(n AS DOUBLE)",
    "mean": "mean",
    "std": "std",
    "min": "min_value",
    "25%": "q1",
    "50%": "median",
    "75%": "q3",
    "max": "max_value",
}


@dataclass(frozen=True)
class Target:
    """The target variable: a continuous column and a column that bins it into classes."""

    value: str
    classes: str


def explore_alone(
    df: DataFrame, categories: Sequence[str], measures: Sequence[str]
) -> Report:
    """Build a univariate report: ``frequencies`` for categories, and ``boxes`` and ``histograms`` for measures."""
    tasks = {}
    if categories:
        tasks["frequencies"] = lambda: frequencies(df, categories)
    if measures:
        tasks["boxes"] = lambda: box_plot_stats(df, measures).filter("n > 0")
        tasks["histograms"] = lambda: histograms(df, measures, pad_constants=False)
    return run_concurrently(df.sparkSession, tasks)


def report_to_long_table(report: Report) -> DataFrame:
    """Union the tables of :func:`explore_alone` in long format: variable, section, label, statistic and value."""
    sections = []
    if "frequencies" in report:
        sections.append(
            _stack_section(
                report["frequencies"],
                "frequency",
                "variable",
                "label",
                count="n",
                percent="percent",
            )
        )
    if "boxes" in report:
        statistics = {
            "count": "n",
            "mean": "mean",
            "std": "std",
            "min": "min_value",
            "max": "max_value",
        }
        quartiles = {"q1": "q1", "median": "median", "q3": "q3"}
        whiskers = {"whisker_low": "whisker_low", "whisker_high": "whisker_high"}
        sections += [
            _stack_section(
                report["boxes"], "describe", "measure", "''", **statistics, **quartiles
            ),
            _stack_section(
                report["histograms"],
                "histogram",
                "measure",
                "CAST(bin AS STRING)",
                count="n",
            ),
            _stack_section(
                report["boxes"],
                "box",
                "measure",
                "''",
                **whiskers,
                outliers="n_low_outliers + n_high_outliers",
            ),
        ]
    return reduce(DataFrame.unionByName, sections)


def flag_report(df: DataFrame, flags: Sequence[str], target: Target) -> Report:
    """Build a bivariate report of 0/1 flags against a target.

    ``flag_counts`` contains the observed and expected counts, their totals and the rates. ``chi_square`` tests the
    flags against the target classes, and ``mann_whitney`` tests them against the continuous target.
    """
    return explore_against_target(df, [], flags, [], target)


def measure_report(
    df: DataFrame, key: Sequence[str], measures: Sequence[str], target: Target
) -> Report:
    """Build a bivariate report of measures against a target.

    ``statistics``, ``letter_values``, ``swarm_points`` and ``scatter_counts`` are grouped by class. ``spearman`` tests
    the measures against the continuous target.
    """
    return explore_against_target(df, key, [], measures, target)


def explore_against_target(
    df: DataFrame,
    key: Sequence[str],
    flags: Sequence[str],
    measures: Sequence[str],
    target: Target,
) -> Report:
    """Build the tables of both :func:`flag_report` and :func:`measure_report`."""
    tasks = {"ranks": lambda: _run_rank_tests(df, flags, measures, target.value)}
    if flags:
        tasks["flags"] = lambda: _flags_by_class(df, flags, target.classes)
    if measures:
        tasks["measures"] = lambda: _measures_by_class(df, key, measures, target)
    return {
        name: table
        for report in run_concurrently(df.sparkSession, tasks).values()
        for name, table in report.items()
    }


def explore_jointly(
    df: DataFrame,
    key: Sequence[str],
    measures: Sequence[str],
    class_column: str,
    flag: str,
) -> Report:
    """Build a multivariate report of several measures by class and flag.

    ``statistics``, ``swarm_points`` and ``violins`` are grouped by class and flag. ``pair_counts``,
    ``class_densities`` (for the pair plot diagonal) and ``letter_values`` are grouped by class only.
    """
    group_columns = [class_column, flag]
    bandwidth = {"bandwidth": scott_bandwidth("std", "n")}
    return run_concurrently(
        df.sparkSession,
        {
            "statistics": lambda: with_expressions(
                describe(df, measures, group_columns).filter("n > 0"), bandwidth
            ),
            "swarm_points": lambda: sample_swarm_points(
                df, key, measures, group_columns
            ),
            "violins": lambda: kernel_densities(df, measures, group_columns),
            "pair_counts": lambda: pair_counts(df, measures, [class_column]),
            "class_densities": lambda: kernel_densities(df, measures, [class_column]),
            "letter_values": lambda: letter_value_table(df, measures, [class_column]),
        },
    )


def class_summary_table(
    df: DataFrame,
    flags: Sequence[str],
    measures: Sequence[str],
    class_column: str,
    levels: Sequence[int | str],
) -> DataFrame:
    """Build a wide summary table with ``variable``, ``label``, one double column per level and an 'All' column.

    Each 0/1 flag has count rows labelled '0', '1' and 'All'. Each measure has rows labelled 'count', 'mean', 'std',
    'min', '25%', '50%', '75%' and 'max'. Only input rows whose ``class_column`` is in ``levels`` are used. Every
    label is included even if it has no data.
    """
    filtered_df = filter_by_values(df, class_column, levels)
    columns = [*map(str, levels), ALL_CLASSES]

    def build_crosstab(flag: str) -> DataFrame:
        pairs_df = project(
            filtered_df,
            {
                "label": f"CAST({sql.value(filtered_df, flag)} AS INT)",
                "class": sql.name(class_column),
            },
        )
        wide_df = Crosstab(pairs_df, "label", "class").wide(ALL_CLASSES, [0, 1], levels)
        count_exprs = {
            column: f"CAST({sql.name(column)} AS DOUBLE)" for column in columns
        }
        return project(
            wide_df, {"variable": sql.text(flag), "label": "label", **count_exprs}
        )

    def build_statistics() -> DataFrame:
        groupings = {
            f"CAST({sql.name(class_column)} AS STRING)": [class_column],
            sql.text(ALL_CLASSES): [],
        }
        describe_tasks = {
            class_expr: partial(describe, filtered_df, measures, by)
            for class_expr, by in groupings.items()
        }
        summaries = run_concurrently(df.sparkSession, describe_tasks)
        labelled_dfs = [
            with_expressions(table, {"variable": "measure", "_class": class_expr})
            for class_expr, table in summaries.items()
        ]
        long_dfs = [
            stack(table, ["variable", "_class"], STATISTIC_LABELS, "label", "value")
            for table in labelled_dfs
        ]
        pivot_exprs = {
            column: f"coalesce(max(IF(_class = {sql.text(column)}, value, NULL)), IF(label = 'count', 0D, NULL))"
            for column in columns
        }
        return aggregate(
            reduce(DataFrame.unionByName, long_dfs), ["variable", "label"], pivot_exprs
        )

    tasks = [partial(build_crosstab, flag) for flag in flags] + (
        [build_statistics] if measures else []
    )
    return reduce(
        DataFrame.unionByName,
        run_concurrently(df.sparkSession, dict(enumerate(tasks))).values(),
    )


def _run_rank_tests(
    df: DataFrame, flags: Sequence[str], measures: Sequence[str], target_column: str
) -> Report:
    ranked_df, target_rank = precompute_target_rank(df, flags, measures, target_column)
    tests = {}
    if flags:
        tests["mann_whitney"] = lambda: mann_whitney(
            ranked_df, flags, target_column, target_rank=target_rank
        )
    if measures:
        tests["spearman"] = lambda: spearman(
            ranked_df, measures, target_column, target_rank=target_rank
        )
    return run_concurrently(df.sparkSession, tests)


def _flags_by_class(df: DataFrame, flags: Sequence[str], class_column: str) -> Report:
    counts = materialize(count_flags(df, flags, class_column))
    return {
        "flag_counts": format_flag_rates(counts, class_column, ALL_CLASSES),
        "chi_square": flag_chi_square(
            format_flag_rates(counts, class_column), class_column
        ),
    }


def _measures_by_class(
    df: DataFrame, key: Sequence[str], measures: Sequence[str], target: Target
) -> Report:
    by = [target.classes]
    tables = run_concurrently(
        df.sparkSession,
        {
            "summary": lambda: letter_value_summary(df, measures, by),
            "swarm_points": lambda: sample_swarm_points(df, key, measures, by),
            "scatter_counts": lambda: scatter_counts(df, measures, target.value, by),
        },
    )
    summary = tables.pop("summary")
    return {
        "statistics": format_description(summary, by),
        "letter_values": format_letter_values(summary, by),
        **tables,
    }


def _stack_section(
    df: DataFrame, section: str, variable: str, label: str, **statistics: str
) -> DataFrame:
    labelled_df = with_expressions(
        df, {"variable": variable, "section": f"'{section}'", "label": label}
    )
    stat_exprs = {
        name: f"CAST({expression} AS DOUBLE)" for name, expression in statistics.items()
    }
    return stack(
        labelled_df, ["variable", "section", "label"], stat_exprs, "statistic", "value"
    )
