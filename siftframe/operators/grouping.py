"""Per-key aggregations. All use map-side partial aggregation, so a hot key shuffles only one row per task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from siftframe.functions import sql
from siftframe.functions.literals import create_literal_df
from siftframe.operators.reshaping import aggregate, project


def latest_date_per_key(df: DataFrame, key: Sequence[str], date_col: str) -> DataFrame:
    """Return the latest date for each key, or null if it has none. Missing key values form their own group."""
    normalized_df = project(
        df, {column: sql.value(df, column) for column in [*key, date_col]}
    )
    return aggregate(normalized_df, key, {date_col: f"max({sql.name(date_col)})"})


def last_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the lexicographic maximum of the ``order_by`` columns for each key. Missing values sort lowest.

    ``extra_aggs`` maps output column names to additional SQL aggregates over all rows of the key.
    """
    extra_aggs = extra_aggs or {}
    fields = ", ".join(
        f"{sql.value(df, column)} AS {sql.name(column)}" for column in order_by
    )
    last_df = aggregate(df, key, {"_last": f"max(struct({fields}))", **extra_aggs})
    return last_df.selectExpr(*sql.names(key), "_last.*", *sql.names(extra_aggs))


def means_by_group(
    df: DataFrame, group_col: str, mean_aliases: Mapping[str, str]
) -> DataFrame:
    """Compute the row count ``n`` and column means per group, plus a grand total row flagged by ``is_overall``.

    ``mean_aliases`` maps input columns to output names; the mean of a 0/1 flag is its rate. Missing values are ignored
    per column. The grand total includes rows with a missing group and is returned even for empty input.
    """
    partial_aggs = {"_n": "count(*)"}
    final_aggs = {"n": "sum(_n)"}
    for i, (column, alias) in enumerate(mean_aliases.items()):
        partial_aggs |= {
            f"_sum{i}": f"sum({sql.number(df, column)})",
            f"_n{i}": f"count({sql.value(df, column)})",
        }
        final_aggs[alias] = f"try_divide(sum(_sum{i}), sum(_n{i}))"
    sums_df = aggregate(
        df.selectExpr("*", f"{sql.value(df, group_col)} AS _group"),
        ["_group"],
        partial_aggs,
    )

    # A rollup over empty input has no grand total, so add a placeholder row with a null group.
    padded_df = sums_df.unionByName(
        create_literal_df(df.sparkSession, [{"_n": 0}], "_n BIGINT"),
        allowMissingColumns=True,
    )
    agg_cols = [
        expr(f"{expression} AS {sql.name(name)}")
        for name, expression in final_aggs.items()
    ]
    return (
        padded_df.rollup("_group")
        .agg(expr("grouping(_group) = 1 AS is_overall"), *agg_cols)
        .filter("is_overall OR _group IS NOT NULL")
        .selectExpr(
            "is_overall", f"_group AS {sql.name(group_col)}", *sql.names(final_aggs)
        )
    )
