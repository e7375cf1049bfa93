"""Equal-width bin counts for histograms, scatter plots and pair plots.

Each operator takes one pass to compute ranges and one to count, regardless of the number of columns. Bins are encoded
as a single integer grouping key, and the result size depends on the number of bins and groups, not on the input size.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from siftframe.functions import sql
from siftframe.functions.literals import nested_literal, create_literal_df
from siftframe.operators.filters import drop_incomplete_rows
from siftframe.operators.reshaping import aggregate, stack

AXIS_FIELDS = "measure STRING, low DOUBLE, high DOUBLE"


@dataclass(frozen=True)
class Axis:
    """The value range of a measure. Both bounds are None if all its values are missing."""

    measure: str
    low: float | None
    high: float | None

    def padded(self) -> "Axis":
        """Widen a zero-width range by 0.5 on each side so that its bins have distinct edges."""
        if self.low is None or self.low < self.high:
            return self
        return Axis(self.measure, self.low - 0.5, self.high + 0.5)

    def bin_of(self, df: DataFrame, bins: int) -> str:
        """Return SQL for a row's bin index. The last bin includes the maximum; a zero-width range uses the middle bin."""
        value = sql.number(df, self.measure)
        if self.low == self.high:
            return f"IF({value} IS NULL, NULL, {bins // 2}L)"
        position = f"({value} - {sql.double(self.low)}) * {bins} / {sql.double(self.high - self.low)}"
        return f"IF({sql.is_not_missing(df, self.measure)}, least(floor({position}), {bins - 1}), NULL)"


def histograms(
    df: DataFrame, measures: Sequence[str], bins: int = 10, pad_constants: bool = True
) -> DataFrame:
    """Return one row per measure and bin, including empty bins, with columns bin, bin_low, bin_high and n.

    A measure whose values are all missing produces no rows. A constant measure gets bins centred on its value, or
    zero-width bins if ``pad_constants`` is False.
    """
    axes = _compute_axes(
        df, [(measure, sql.number(df, measure)) for measure in measures]
    )
    if pad_constants:
        axes = [axis.padded() for axis in axes]
    counts_df = _count_bin_codes(
        df, [], [f"{i * bins} + {axis.bin_of(df, bins)}" for i, axis in enumerate(axes)]
    )

    non_empty_axes = [
        {"first_code": i * bins, **asdict(axis)}
        for i, axis in enumerate(axes)
        if axis.low is not None
    ]
    all_bins_df = (
        create_literal_df(
            df.sparkSession, non_empty_axes, f"first_code BIGINT, {AXIS_FIELDS}"
        )
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .selectExpr("*", "first_code + bin AS _code")
    )
    broadcast_counts_df = broadcast(
        counts_df
    )  # Safe to broadcast: at most one row per bin.
    return all_bins_df.join(broadcast_counts_df, "_code", "left").selectExpr(
        "measure",
        "bin",
        f"low + bin * (high - low) / {bins} AS bin_low",
        f"low + (bin + 1) * (high - low) / {bins} AS bin_high",
        "coalesce(n, 0) AS n",
    )


def scatter_counts(
    df: DataFrame,
    measures: Sequence[str],
    y: str,
    by: Sequence[str] = (),
    bins: int = 50,
    pad_constants: bool = True,
) -> DataFrame:
    """Return scatter plot data: counts of the non-empty 2D bins of each measure against ``y``, per group.

    Each plot uses the rows where both values are present, and its axes span those rows across all groups.
    See :func:`histograms` for ``pad_constants``.
    """
    valid_df = drop_incomplete_rows(df, [*by, y])
    measure_exprs = []
    for x in measures:
        measure_exprs += [
            (x, sql.number(df, x)),
            (y, f"IF({sql.is_not_missing(df, x)}, {sql.number(df, y)}, NULL)"),
        ]
    axes = [
        axis.padded() if pad_constants else axis
        for axis in _compute_axes(valid_df, measure_exprs)
    ]
    return _joint_counts(valid_df, list(zip(axes[::2], axes[1::2])), by, bins)


def pair_counts(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Return pair plot data: 2D bin counts for each pair of measures per group, with histograms on the diagonal.

    A measure uses the same axis in all of its pairs.
    """
    valid_df = drop_incomplete_rows(df, by)
    axes = _compute_axes(
        valid_df, [(measure, sql.number(df, measure)) for measure in measures]
    )
    return _joint_counts(
        valid_df, list(combinations_with_replacement(axes, 2)), by, bins
    )


def _compute_axes(
    df: DataFrame, measure_exprs: Sequence[tuple[str, str]]
) -> list[Axis]:
    bounds = df.selectExpr(
        *[
            f"array(min({expr}), max({expr})) AS c{i}"
            for i, (_, expr) in enumerate(measure_exprs)
        ]
    ).first()
    return [
        Axis(measure, low, high)
        for (measure, _), (low, high) in zip(measure_exprs, bounds)
    ]


def _count_bin_codes(
    df: DataFrame, by: Sequence[str], codes: Sequence[str]
) -> DataFrame:
    stacked_df = stack(
        df, by, {f"_code{i}": code for i, code in enumerate(codes)}, "_source", "_code"
    )
    return aggregate(
        stacked_df.filter("_code IS NOT NULL"), [*by, "_code"], {"n": "count(*)"}
    )


def _joint_counts(
    df: DataFrame, axis_pairs: Sequence[tuple[Axis, Axis]], by: Sequence[str], bins: int
) -> DataFrame:
    grid_size = bins * bins
    codes = [
        f"{i * grid_size}L + {x.bin_of(df, bins)} * {bins} + {y.bin_of(df, bins)}"
        for i, (x, y) in enumerate(axis_pairs)
    ]
    axes_lookup = nested_literal(
        [{"x": asdict(x), "y": asdict(y)} for x, y in axis_pairs],
        f"ARRAY<STRUCT<x STRUCT<{AXIS_FIELDS}>, y STRUCT<{AXIS_FIELDS}>>>",
    )
    return (
        _count_bin_codes(df, by, codes)
        .withColumn("_plot", axes_lookup[F.expr(f"CAST(_code DIV {grid_size} AS INT)")])
        .selectExpr(
            "*",
            f"CAST(_code % {grid_size} DIV {bins} AS INT) AS x_bin",
            f"CAST(_code % {bins} AS INT) AS y_bin",
        )
        .selectExpr(
            "_plot.x.measure AS x_measure",
            "_plot.y.measure AS y_measure",
            *sql.names(by),
            "x_bin",
            "y_bin",
            f"_plot.x.low + (x_bin + 0.5D) * (_plot.x.high - _plot.x.low) / {bins} AS x_mid",
            f"_plot.y.low + (y_bin + 0.5D) * (_plot.y.high - _plot.y.low) / {bins} AS y_mid",
            "n",
        )
    )
