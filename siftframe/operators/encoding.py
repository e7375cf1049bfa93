"""Encode categorical columns as 0/1 indicators."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from siftframe.functions import sql
from siftframe.functions.columns import require_columns
from siftframe.functions.scalars import to_indicator
from siftframe.operators.filters import drop_incomplete_rows
from siftframe.operators.profiling import distinct_values
from siftframe.operators.reshaping import with_expressions
from siftframe.runtime.limits import MAX_LEVELS


@dataclass(frozen=True)
class DummyEncoding:
    """Dummy encoding with one indicator per listed level. Unlisted and missing values are encoded as all zeros."""

    column: str
    levels: tuple[str, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, drop_first: bool = True
    ) -> "DummyEncoding":
        """Collect the column's levels in ascending order, sorting strings by code point.

        With ``drop_first``, the first level is the baseline and gets no indicator.
        """
        max_levels = MAX_LEVELS.get(df.sparkSession)
        distinct_df = distinct_values(drop_incomplete_rows(df, [column]), column)
        level_rows = (
            distinct_df.selectExpr("*", f"CAST({sql.name(column)} AS STRING)")
            .limit(max_levels + 1)
            .collect()
        )
        if len(level_rows) > max_levels:
            raise ValueError(
                f"{column!r} has over {max_levels} levels. Group its levels, or raise {MAX_LEVELS.key}."
            )
        levels = [label for _, label in sorted(level_rows)]
        return cls(column, tuple(levels[1:] if drop_first else levels))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the column with indicator columns named ``<column>_<level>``."""
        require_columns(df, [self.column])
        return with_expressions(
            df, dict(zip(self.indicator_names(df), self._indicators()))
        ).drop(self.column)

    def as_array(self) -> Column:
        """Return the indicators as a single array column, whose type does not depend on the data."""
        return expr(f"CAST(array({', '.join(self._indicators())}) AS ARRAY<INT>)")

    def gathered(self, df: DataFrame) -> Column:
        """Like :meth:`as_array`, but assemble the array from the columns that :meth:`transform` adds to ``df``."""
        return expr(
            f"CAST(array({', '.join(sql.names(self.indicator_names(df)))}) AS ARRAY<INT>)"
        )

    def indicator_names(self, df: DataFrame) -> list[str]:
        """Return the indicator column names, appending underscores to resolve collisions.

        Names are compared case-insensitively, as they are in Spark.
        """
        used_names = {column.casefold() for column in df.columns}
        names = []
        for level in self.levels:
            name = f"{self.column}_{level}"
            while name.casefold() in used_names:
                name += "_"
            used_names.add(name.casefold())
            names.append(name)
        return names

    def _indicators(self) -> list[str]:
        return [
            f"CAST(CAST({sql.name(self.column)} AS STRING) <=> {sql.text(level)} AS INT)"
            for level in self.levels
        ]


def binary_indicator(
    df: DataFrame, column: str, level: Any, output_col: str
) -> DataFrame:
    """Replace a column with a flag in the same position: 1 where it equals ``level``, otherwise 0."""
    require_columns(df, [column])
    return df.withColumn(
        column, to_indicator(col(sql.name(column)) == level)
    ).withColumnRenamed(column, output_col)
