"""Linear feature scaling that is fitted on one table and can be applied to any other.

MLlib's scalers require vector columns without nulls, use the sample standard deviation and map a constant column to
0.5. These scalers work on plain columns, ignore missing values per column, and map a constant column to 0.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from siftframe.functions import sql
from siftframe.functions.columns import numeric_columns
from siftframe.functions.literals import create_literal_df
from siftframe.operators.reshaping import with_expressions

SCALING_SCHEMA = "position INT, column_name STRING, offset DOUBLE, scale DOUBLE, min_value DOUBLE, max_value DOUBLE"


@dataclass(frozen=True)
class ColumnScale:
    """Maps x to (x - offset) / scale. A column with no training values has no offset and scales to null."""

    offset: float | None
    scale: float
    min_value: float | None
    max_value: float | None


@dataclass(frozen=True)
class Scaling:
    """Fitted scaling parameters for a set of columns."""

    columns: Mapping[str, ColumnScale]

    @classmethod
    def min_max(
        cls, train_df: DataFrame, columns: Sequence[str] | None = None
    ) -> "Scaling":
        """Fit min-max scaling to [0, 1], by default on all numeric columns. Out-of-range values are not clipped."""
        column_stats = _collect_column_stats(train_df, columns, ("min", "max"))
        scales = {
            name: ColumnScale(low, high - low if low != high else 1.0, low, high)
            for name, (low, high) in column_stats
        }
        return cls(scales)

    @classmethod
    def standard(
        cls, train_df: DataFrame, columns: Sequence[str] | None = None
    ) -> "Scaling":
        """Fit z-score scaling using the mean and population standard deviation. Constant columns get a scale of 1."""
        scales = {}
        for name, (low, high, mean, stddev) in _collect_column_stats(
            train_df, columns, ("min", "max", "avg", "stddev_pop")
        ):
            offset, scale = (low, 1.0) if low == high else (mean, stddev or 1.0)
            scales[name] = ColumnScale(offset, scale, low, high)
        return cls(scales)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Scaling":
        """Load a scaling from the output of :meth:`to_table`."""
        rows = sorted(table.collect(), key=lambda row: row.position)
        return cls(
            {
                row.column_name: ColumnScale(
                    row.offset, row.scale, row.min_value, row.max_value
                )
                for row in rows
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the fitted parameters to a DataFrame with one row per column."""
        rows = [
            {"position": position, "column_name": name, **asdict(scale)}
            for position, (name, scale) in enumerate(self.columns.items())
        ]
        return create_literal_df(spark, rows, SCALING_SCHEMA)

    def transform(
        self, df: DataFrame, output_names: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Scale all fitted columns in place, or only those in ``output_names``, which maps them to output columns."""
        scaled_exprs = {}
        for column, name in self._names(output_names).items():
            params = self.columns[column]
            scaled_exprs[name] = (
                f"({sql.number(df, column)} - {sql.double(params.offset)}) / {sql.double(params.scale)}"
            )
        return with_expressions(df, scaled_exprs)

    def inverse(
        self, df: DataFrame, output_names: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Invert :meth:`transform` given the same ``output_names``, restoring each column from its scaled version."""
        inverse_exprs = {}
        for column, name in self._names(output_names).items():
            params = self.columns[column]
            inverse_exprs[column] = (
                f"{sql.number(df, name)} * {sql.double(params.scale)} + {sql.double(params.offset)}"
            )
        return with_expressions(df, inverse_exprs)

    def _names(self, output_names: Mapping[str, str] | None) -> Mapping[str, str]:
        return (
            {column: column for column in self.columns}
            if output_names is None
            else output_names
        )


def _collect_column_stats(
    df: DataFrame, columns: Sequence[str] | None, agg_functions: Sequence[str]
) -> list[tuple[str, list]]:
    columns = numeric_columns(df) if columns is None else columns
    array_exprs = [
        f"array({', '.join(f'{function}({sql.number(df, column)})' for function in agg_functions)}) AS c{i}"
        for i, column in enumerate(columns)
    ]
    return list(zip(columns, df.selectExpr(*array_exprs).first())) if columns else []
