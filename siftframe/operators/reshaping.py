"""Select, rename and reshape columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from siftframe.functions import sql
from siftframe.functions.columns import numeric_columns, require_columns


def project(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Select SQL expressions, aliased to the given names."""
    return df.selectExpr(
        *[
            f"{expression} AS {sql.name(name)}"
            for name, expression in expressions.items()
        ]
    )


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection, using SQL expressions over the input columns."""
    return project(
        df, {column: sql.name(column) for column in df.columns} | dict(expressions)
    )


def aggregate(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by columns and compute SQL aggregates, aliased to the given names."""
    columns = [
        expr(f"{expression} AS {sql.name(name)}")
        for name, expression in aggregates.items()
    ]
    return df.groupBy(*sql.names(by)).agg(*columns)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    require_columns(df, columns)
    return df.selectExpr(*sql.names(columns))


def select_numeric(df: DataFrame) -> DataFrame:
    """Select the numeric columns."""
    return select_columns(df, numeric_columns(df))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the named columns. Duplicate names are allowed, but an unknown name is an error, not a silent no-op."""
    require_columns(df, columns)
    return df.drop(*columns)


def rename_columns(
    df: DataFrame, names: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Rename all columns by position, or a subset using an old-to-new mapping. Swapping two names is supported."""
    if isinstance(names, Mapping):
        require_columns(df, names)
        return df.toDF(*[names.get(column, column) for column in df.columns])
    if len(names) != len(df.columns):
        raise ValueError(
            f"Got {len(names)} names for the {len(df.columns)} columns {df.columns}."
        )
    return df.toDF(*names)


def stack(
    df: DataFrame,
    id_columns: Sequence[str],
    expressions: Mapping[str, str],
    name: str,
    value: str,
) -> DataFrame:
    """Unpivot to one row per input row and SQL expression, with the ID columns and the expression's name and value."""
    values = [
        expr(f"{expression} AS {sql.name(label)}")
        for label, expression in expressions.items()
    ]
    return df.unpivot(sql.names(id_columns), values, name, value)


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    measures: Sequence[str],
    name: str = "measure",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and measure, without a shuffle. Rows with missing values are kept."""
    return stack(
        df,
        id_columns,
        {measure: sql.number(df, measure) for measure in measures},
        name,
        value,
    )


def melt_numbered(
    df: DataFrame,
    id_columns: Sequence[str],
    measures: Sequence[str],
    index_column: str,
    value: str,
) -> DataFrame:
    """Like :func:`melt`, but identify each measure by its index, which is cheaper to hash and shuffle than its name."""
    measure_exprs = ", ".join(
        f"CAST({sql.name(measure)} AS DOUBLE)" for measure in measures
    )
    require_columns(df, measures)
    long_df = df.selectExpr(
        *sql.names(id_columns),
        f"posexplode(CAST(array({measure_exprs}) AS ARRAY<DOUBLE>)) AS (_at, _raw)",
    )
    return long_df.selectExpr(
        *sql.names(id_columns),
        f"CAST(_at AS SMALLINT) AS {sql.name(index_column)}",
        f"nanvl(_raw, NULL) AS {sql.name(value)}",
    )


def melt_as_text(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    name: str = "variable",
    value: str = "label",
) -> DataFrame:
    """Like :func:`melt`, but cast values to strings to support categorical columns of any type."""
    return stack(
        df,
        id_columns,
        {column: f"CAST({sql.value(df, column)} AS STRING)" for column in columns},
        name,
        value,
    )
