"""Build small DataFrames and compare tables ignoring row order, with a tolerance for floating-point summation error."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from siftframe.sources.schemas import TABLES

SPARK_TYPE_NAMES = {"INTEGER": "int", "VARCHAR": "string", "INTEGER[]": "array<int>"}


def to_tuples(
    rows: DataFrame | pd.DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Convert rows to tuples. NaN in pandas input becomes None; elsewhere it stays NaN and never compares equal."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pd.DataFrame):
        rows = pa.Table.from_pandas(rows, preserve_index=False)
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    actual, expected = to_tuples(actual), to_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        non_float_key = [
            (value is None, value)
            for i, value in enumerate(row)
            if i not in float_indices
        ]
        return non_float_key + [
            (row[i] is None, row[i] and float(f"{row[i]:.10e}"))
            for i in sorted(float_indices)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row == expected_row or is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each dataset."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(
    actual: pa.Table, dtypes: list[tuple[str, str]], query: str, data_dir: str | Path
) -> None:
    """Assert that the column names, column types and rows match the result of running ``query`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{dtypes} instead of {expected.columns} as {expected_types}"
        assert_same_rows(actual, expected.fetchall())


def make_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame from lists of values, keeping NaN distinct from null. All-null columns are cast to double."""
    arrays = {name: pa.array(values) for name, values in columns.items()}
    typed_arrays = {
        name: array.cast(pa.float64()) if array.type == pa.null() else array
        for name, array in arrays.items()
    }
    return spark.createDataFrame(pa.table(typed_arrays))
