"""Row filters that support predicate pushdown. Missing values fail every comparison."""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from siftframe.functions import sql


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (all columns by default)."""
    columns = df.columns if columns is None else columns
    return df.filter(sql.all_not_missing(df, columns)) if columns else df


def filter_by_values(df: DataFrame, column: str, values: Iterable[Any]) -> DataFrame:
    """Keep rows where ``column`` is one of ``values``."""
    return drop_incomplete_rows(df, [column]).filter(
        col(sql.name(column)).isin(list(values))
    )


def filter_between(
    df: DataFrame, column: str, above: float | None = None, below: float | None = None
) -> DataFrame:
    """Keep rows where ``column`` is strictly between the bounds. Either bound may be omitted."""
    conditions = [sql.is_not_missing(df, column)]
    if above is not None:
        conditions.append(f"{sql.name(column)} > {sql.double(above)}")
    if below is not None:
        conditions.append(f"{sql.name(column)} < {sql.double(below)}")
    return df.filter(sql.all_of(conditions))
