"""Exact quantiles and descriptive statistics for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. These operators use a selection algorithm
instead: counting passes find the few cells (value ranges) that contain the target positions, and only the rows in
those cells are shuffled and sorted. The input is scanned twice, regardless of its size and the number of measures,
groups or quantiles.

Quantile p is linearly interpolated at the zero-based position (n - 1) * p of the sorted values.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from siftframe.functions import sql
from siftframe.functions.columns import numeric_columns
from siftframe.functions.literals import create_literal_df
from siftframe.operators.cells import CellIndex, quantile_position
from siftframe.operators.reshaping import aggregate

QUARTILES = (0.25, 0.5, 0.75)
STATISTICS = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")


def summarize(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    points: Sequence[float] = QUARTILES,
    out_of: int = 1,
    moments: bool = True,
) -> DataFrame:
    """Return one row per measure and group with the count n and a ``quantiles`` map.

    ``quantiles`` maps each of the ``points`` to the quantile ``point / out_of``. If ``moments`` is true, the result
    also includes mean, std (sample), min_value and max_value. A group with no values is still returned, with n = 0
    and null statistics.
    """
    if not points or not all(0 <= point <= out_of for point in points):
        raise ValueError(
            f"There must be quantile points, and they must lie from 0 to {out_of}: {list(points)}"
        )
    points = sorted(set(points))
    index = CellIndex(df, measures, by, points, out_of, moments=moments)

    group_stats_expr = (
        f"struct(_cell.total AS n{', _moments.*' if moments else ''}) AS _group"
    )
    partial_dfs = [
        index.levels[0].table.selectExpr(*sql.names(index.keys), group_stats_expr),
        *_values_at_positions(index),
    ]
    if not by and index.levels[0].n_rows == 0:
        measure_rows = [
            {"_measure": measure_index} for measure_index in range(len(measures))
        ]
        partial_dfs.append(
            create_literal_df(df.sparkSession, measure_rows, "_measure SMALLINT")
        )
    aggregated_df = aggregate(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), partial_dfs),
        index.keys,
        {
            "_group": "first(_group, true)",
            "_sorted": "map_from_entries(collect_list(_entry))",
        },
    )

    point_array = sql.double_array_literal(points)
    position = quantile_position("_group.n", "_point", out_of)
    lower = f"try_element_at(_sorted, floor({position}))"
    upper = f"try_element_at(_sorted, ceil({position}))"
    interpolated = f"transform({point_array}, _point -> {lower} + ({upper} - {lower}) * ({position} - floor({position})))"
    return aggregated_df.selectExpr(
        f"{sql.label_at_index('_measure', measures)} AS measure",
        *sql.names(by),
        "coalesce(_group.n, 0) AS n",
        *[
            f"_group.{stat} AS {stat}"
            for stat in ("mean", "std", "min_value", "max_value")
            if moments
        ],
        f"map_from_arrays({point_array}, {interpolated}) AS quantiles",
    )


def format_description(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert a summary to the output schema of :func:`describe`. The summary must include the quartiles."""
    quartiles = {
        name: f"quantiles[{sql.double(point)}]"
        for name, point in zip(("q1", "median", "q3"), QUARTILES)
    }
    stat_exprs = [f"{quartiles.get(stat, stat)} AS {stat}" for stat in STATISTICS]
    return summary.selectExpr(*sql.names(by), "measure", "n", *stat_exprs)


def describe(
    df: DataFrame, measures: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return n, mean, std, min_value, q1, median, q3 and max_value per group and measure.

    ``measures`` defaults to all numeric columns not in ``by``.
    """
    measures = numeric_columns(df, exclude=by) if measures is None else measures
    return format_description(summarize(df, measures, by), by)


def compute_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    points: Sequence[float],
    by: Sequence[str] = (),
    out_of: int = 1,
) -> DataFrame:
    """Return one row per group, measure and ``point``, with the count n and the quantile ``value``."""
    summary = summarize(df, measures, by, points, out_of, moments=False)
    return summary.selectExpr(
        *sql.names(by), "measure", "n", "explode(quantiles) AS (point, value)"
    )


def compute_medians(df: DataFrame, measures: Sequence[str]) -> dict[str, float | None]:
    """Return the median of each measure over the whole table, or None for a measure with no values."""
    return {
        row.measure: row.value
        for row in compute_quantiles(df, measures, [0.5]).collect()
    }


def _values_at_positions(index: CellIndex) -> list[DataFrame]:
    """Return DataFrames of (keys, ``_entry``) whose union maps every target position to its value."""
    keys = sql.names(index.keys)
    entries_expr = "explode(transform(_cell.wanted, _at -> struct(_at AS position, _cell.low AS value))) AS _entry"
    entry_dfs = [
        level.table.filter("_cell.low = _cell.high").selectExpr(*keys, entries_expr)
        for level in index.levels
    ]
    if index.unsorted_measures:
        cell_row_number = f"row_number() OVER (PARTITION BY _below, {', '.join(keys)} ORDER BY _value)"
        entry_dfs.append(
            index.locate(index.values)
            .filter("_cell.low < _cell.high")
            .selectExpr(
                *keys, "_value", "_cell.below AS _below", "_cell.wanted AS _wanted"
            )
            .selectExpr("*", f"_below + {cell_row_number} - 1 AS _position")
            .filter("array_contains(_wanted, _position)")
            .selectExpr(
                *keys, "struct(_position AS position, _value AS value) AS _entry"
            )
        )
    return entry_dfs
