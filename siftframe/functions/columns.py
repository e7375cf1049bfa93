"""Schema inspection and validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing columns required by a job or operator."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise a single ``MissingColumnsError`` listing all missing columns, if there are any."""
    available = df.schema.names
    missing = [column for column in dict.fromkeys(columns) if column not in available]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {missing}; it has {available}."
        )


def get_column_type(df: DataFrame, column: str) -> DataType:
    require_columns(df, [column])
    return df.schema[column].dataType


def columns_of_type(
    df: DataFrame, data_type: type[DataType], exclude: Iterable[str] = ()
) -> list[str]:
    """Return the names of the columns of the given type, in schema order."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in excluded
    ]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the integer, floating-point and decimal columns. Booleans are not numeric."""
    return columns_of_type(df, NumericType, exclude)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
