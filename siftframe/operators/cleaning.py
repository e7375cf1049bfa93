"""Normalise, drop and fill missing values."""

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StringType

from siftframe.functions import sql
from siftframe.functions.columns import columns_of_type
from siftframe.operators.quantiles import compute_medians
from siftframe.operators.reshaping import with_expressions, project, select_columns
from siftframe.runtime.workspace import materialize_with_metrics


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, so that null is the only representation of a missing value."""
    return project(df, {column: sql.value(df, column) for column in df.columns})


def empty_text_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, matching the behaviour of a CSV round trip."""
    string_cols = columns_of_type(df, StringType)
    return with_expressions(
        df,
        {
            column: f"IF({sql.name(column)} = '', NULL, {sql.name(column)})"
            for column in string_cols
        },
    )


def to_presence_flags(df: DataFrame, keep_cols: Collection[str]) -> DataFrame:
    """Convert columns not in ``keep_cols`` to true (present) or null (missing), which is all missing-value rules need."""
    return with_expressions(
        df,
        {
            name: f"IF({sql.is_not_missing(df, name)}, true, NULL)"
            for name in df.columns
            if name not in keep_cols
        },
    )


def min_required_count(fraction: float, total: int) -> int:
    """Return ``fraction`` of ``total`` as a count. Rounds half to even, so half of 5 is 2."""
    return round(fraction * total)


def find_dense_columns(df: DataFrame, min_fraction: float = 0.5) -> list[str]:
    """Return the columns that are non-missing in at least ``min_fraction`` of the rows. Scans the input once."""
    n_rows, n_present = df.selectExpr(
        "count(*)", f"{_non_missing_counts(df)} AS n_present"
    ).first()
    return _filter_dense_columns(df.columns, n_present, n_rows, min_fraction)


def materialize_with_dense_columns(
    df: DataFrame, min_fraction: float = 0.5
) -> tuple[DataFrame, list[str]]:
    """Materialize an expensive DataFrame and find its dense columns in one pass. See :func:`find_dense_columns`."""
    materialized = materialize_with_metrics(df, n_present=_non_missing_counts(df))
    return materialized.table, _filter_dense_columns(
        df.columns, materialized.figures["n_present"], materialized.n_rows, min_fraction
    )


def is_dense_row(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.7
) -> str:
    """Return a SQL predicate for rows that are non-missing in at least ``min_fraction`` of ``columns``."""
    n_present = sql.count_true([sql.is_not_missing(df, column) for column in columns])
    return f"{n_present} >= {min_required_count(min_fraction, len(columns))}"


def drop_sparse_columns(df: DataFrame, min_fraction: float = 0.5) -> DataFrame:
    return select_columns(df, find_dense_columns(df, min_fraction))


def drop_sparse_rows(df: DataFrame, min_fraction: float = 0.7) -> DataFrame:
    return df.filter(is_dense_row(df, df.columns, min_fraction))


def drop_sparse_columns_and_rows(
    df: DataFrame, min_column_fraction: float = 0.5, min_row_fraction: float = 0.7
) -> DataFrame:
    """Drop sparse columns, then the rows that are sparse in the remaining columns."""
    return drop_sparse_rows(
        drop_sparse_columns(df, min_column_fraction), min_row_fraction
    )


def fill_constants(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Fill missing values with a constant per column. Integer columns are widened so fractions are not truncated."""
    return df.withColumns(
        {
            name: coalesce(expr(sql.value(df, name)), lit(value))
            for name, value in fill_values.items()
        }
    )


def fill_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values with each column's exact median. A column that is entirely missing stays null."""
    return fill_constants(df, compute_medians(df, columns))


def _non_missing_counts(df: DataFrame) -> str:
    return f"array({', '.join(f'count({sql.value(df, column)})' for column in df.columns)})"


def _filter_dense_columns(
    columns: Sequence[str], n_present: Sequence[int], n_rows: int, min_fraction: float
) -> list[str]:
    return [
        column
        for column, n in zip(columns, n_present)
        if n >= min_required_count(min_fraction, n_rows)
    ]
