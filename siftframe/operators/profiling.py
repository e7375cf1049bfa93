"""Profile table shapes, missing values and value counts. Each report scans its table once, regardless of width."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import DoubleType, FloatType

from siftframe.functions import sql
from siftframe.functions.columns import get_column_type
from siftframe.functions.scalars import round_half_even
from siftframe.operators.ordering import running_total, top_rows
from siftframe.operators.reshaping import melt, melt_as_text, project


def shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with table_name, n_rows, n_columns and n_cells."""
    shape_dfs = [
        df.selectExpr(
            f"{sql.text(name)} AS table_name",
            "count(*) AS n_rows",
            f"{len(df.columns)} AS n_columns",
            f"count(*) * {len(df.columns)} AS n_cells",
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, shape_dfs)


def missing_by_column(df: DataFrame) -> DataFrame:
    """Return each column's type, n_rows, n_present, n_missing and fraction_missing (0 to 1; null for empty input)."""
    counts = _aggregate_per_column(
        df, {"n_present": lambda column: f"count({sql.value(df, column)})"}
    )
    return counts.selectExpr("inline(columns)", "n_rows").selectExpr(
        "column_name",
        "data_type",
        "n_rows",
        "n_present",
        "n_rows - n_present AS n_missing",
        "try_divide(n_rows - n_present, n_rows) AS fraction_missing",
    )


def top_missing_columns(df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` columns with the most missing values, ranked in ``place``. Ties are broken by column name."""
    report = missing_by_column(df).select(
        "column_name", "n_missing", "fraction_missing"
    )
    return top_rows(report, {"n_missing": "desc", "column_name": "asc"}, n)


def missing_count_distribution(df: DataFrame) -> DataFrame:
    """Count rows by their number of missing values, and also report that number as a fraction of the columns."""
    n_columns = len(df.columns)
    n_present = sql.count_true(
        [sql.is_not_missing(df, column) for column in df.columns]
    )
    counts = (
        df.selectExpr(f"{n_columns} - {n_present} AS n_columns_missing")
        .groupBy("n_columns_missing")
        .count()
    )
    return counts.selectExpr(
        "n_columns_missing",
        "count AS n_rows",
        f"n_columns_missing / {n_columns} AS fraction_columns_missing",
    )


def cell_indicators(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the key columns and two 0/1 indicators per column, ``<column>_missing`` and ``<column>_zero``."""
    expressions = {column: sql.name(column) for column in key}
    for column in columns:
        expressions[f"{column}_missing"] = (
            f"CAST(NOT {sql.is_not_missing(df, column)} AS INT)"
        )
        expressions[f"{column}_zero"] = f"CAST({sql.is_zero(df, column)} AS INT)"
    return project(df, expressions)


def profile_zeros_and_nulls(df: DataFrame) -> DataFrame:
    """Return zero and null counts and percentages (one decimal) per column, ranked by descending null count.

    Zero is often a placeholder for "unknown", so the two are reported together. Every row includes the table's shape.
    """
    aggregates = {
        "n_zero": lambda column: f"count_if({sql.is_zero(df, column)})",
        "n_null": lambda column: f"count(*) - count({sql.value(df, column)})",
    }
    counts = _aggregate_per_column(df, aggregates).selectExpr(
        "inline(columns)",
        "n_rows",
        "size(filter(columns, c -> c.n_null > 0)) AS n_columns_with_nulls",
    )
    return top_rows(
        counts, {"n_null": "desc", "column_name": "asc"}, len(df.columns)
    ).select(
        "column_name",
        "place",
        "data_type",
        "n_zero",
        "n_null",
        round_half_even(expr("try_divide(100D * n_null, n_rows)"), 1).alias(
            "percent_null"
        ),
        expr("n_zero + n_null AS n_zero_or_null"),
        round_half_even(expr("try_divide(100D * (n_zero + n_null), n_rows)"), 1).alias(
            "percent_zero_or_null"
        ),
        "n_rows",
        expr(f"{len(df.columns)} AS n_columns"),
        "n_columns_with_nulls",
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including one null row if any value is missing."""
    return project(df, {column: sql.value(df, column)}).distinct()


def value_counts(
    df: DataFrame, columns: Sequence[str], keep_missing: bool = False
) -> DataFrame:
    """Return the row count ``n`` for every distinct value of each column.

    Floating-point values are stored in ``value_number`` and all others in ``value_text`` to avoid losing precision.
    """
    float_columns = [
        column
        for column in columns
        if isinstance(get_column_type(df, column), DoubleType | FloatType)
    ]
    other_columns = [column for column in columns if column not in float_columns]
    melted_dfs = []
    if float_columns:
        values = melt(df, [], float_columns, "column_name", "value_number")
        melted_dfs.append(values.selectExpr("*", "CAST(NULL AS STRING) AS value_text"))
    if other_columns:
        values = melt_as_text(df, [], other_columns, "column_name", "value_text")
        melted_dfs.append(
            values.selectExpr("*", "CAST(NULL AS DOUBLE) AS value_number")
        )
    values = reduce(DataFrame.unionByName, melted_dfs)
    if not keep_missing:
        values = values.filter("value_number IS NOT NULL OR value_text IS NOT NULL")
    return values.groupBy("column_name", "value_number", "value_text").agg(
        expr("count(*) AS n")
    )


def ranked_value_counts(
    df: DataFrame, columns: Sequence[str], keep_missing: bool = False
) -> DataFrame:
    """Return :func:`value_counts` with a per-column rank in ``place``, ordered by descending count, then by value."""
    order = {"n": "desc", "value_number": "asc", "value_text": "asc"}
    return running_total(
        value_counts(df, columns, keep_missing), order, "place", by=["column_name"]
    )


def frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each label's count ``n`` and its ``percent`` (two decimals) of the variable's non-missing values."""
    labels = melt_as_text(df, [], columns).filter("label IS NOT NULL")
    counts = labels.groupBy("variable", "label").agg(expr("count(*) AS n"))
    variable_totals = counts.groupBy("variable").agg(expr("sum(n) AS total"))
    return counts.join(broadcast(variable_totals), "variable").select(
        "variable",
        "label",
        "n",
        round_half_even(expr("n / total * 100"), 2).alias("percent"),
    )


def _aggregate_per_column(
    df: DataFrame, aggregates: Mapping[str, Callable[[str], str]]
) -> DataFrame:
    """Return a single row with n_rows and an array of per-column structs.

    Each function in ``aggregates`` takes a column name and returns a SQL aggregate expression.
    """
    structs = []
    for column in df.columns:
        fields = [
            f"{sql.text(column)} AS column_name",
            f"{sql.text(get_column_type(df, column).simpleString())} AS data_type",
        ]
        fields += [
            f"{build_expr(column)} AS {name}" for name, build_expr in aggregates.items()
        ]
        structs.append(f"struct({', '.join(fields)})")
    return df.selectExpr(
        f"array({', '.join(structs)}) AS columns", "count(*) AS n_rows"
    )
