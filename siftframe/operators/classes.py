"""Discretize a measure into ordered quantile classes, for example to explore a continuous target by class."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from siftframe.functions import sql
from siftframe.functions.literals import create_literal_df
from siftframe.operators.quantiles import QUARTILES, compute_quantiles
from siftframe.operators.reshaping import with_expressions


@dataclass(frozen=True)
class QuantileClasses:
    """Class boundaries for a measure, keyed by quantile point. Fit on one DataFrame and apply to any other."""

    measure: str
    cuts: Mapping[float, float | None]

    @classmethod
    def fit(
        cls, train_df: DataFrame, measure: str, points: Sequence[float] = QUARTILES
    ) -> "QuantileClasses":
        return cls(
            measure,
            dict(
                sorted(
                    compute_quantiles(train_df, [measure], points)
                    .select("point", "value")
                    .collect()
                )
            ),
        )

    @property
    def levels(self) -> list[int]:
        return list(range(1, len(self.cuts) + 2))

    def transform(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based class as ``output_col``. A value on a boundary belongs to the lower class.

        The class is null if the value is missing or the training data had no values.
        """
        above_cut_exprs = [
            f"{sql.number(df, self.measure)} > {sql.double(cut)}"
            for cut in self.cuts.values()
        ]
        return with_expressions(
            df, {output_col: f"1 + {sql.count_true(above_cut_exprs)}"}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            {"measure": self.measure, "point": point, "cut": cut}
            for point, cut in self.cuts.items()
        ]
        return create_literal_df(
            spark, rows, "measure STRING, point DOUBLE, cut DOUBLE"
        )
