"""Outlier detection with Tukey's fences: outliers lie ``k`` or more interquartile ranges beyond the quartiles."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from siftframe.functions import sql
from siftframe.functions.literals import create_literal_df
from siftframe.operators.filters import filter_between, drop_incomplete_rows
from siftframe.operators.joins import broadcast_or_salted_join
from siftframe.operators.ordering import running_total
from siftframe.operators.quantiles import summarize
from siftframe.operators.reshaping import aggregate, with_expressions
from siftframe.operators.sketches import estimate_group_quartiles
from siftframe.runtime.workspace import materialize_with_metrics

TUKEY_K = 1.5


def with_fences(quartiles_df: DataFrame, k: float = TUKEY_K) -> DataFrame:
    """Add iqr, lower_fence and upper_fence to a DataFrame with the columns q1 and q3."""
    margin = f"{sql.double(k)} * (q3 - q1)"
    return with_expressions(
        quartiles_df,
        {
            "iqr": "q3 - q1",
            "lower_fence": f"q1 - {margin}",
            "upper_fence": f"q3 + {margin}",
        },
    )


def compute_fences(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = (), k: float = TUKEY_K
) -> DataFrame:
    """Compute n, the exact q1 and q3, iqr, lower_fence and upper_fence per group and measure."""
    summary_df = summarize(df, measures, by, (0.25, 0.75), moments=False)
    quartiles_df = summary_df.selectExpr(
        *sql.names(by),
        "measure",
        "n",
        "quantiles[0.25D] AS q1",
        "quantiles[0.75D] AS q3",
    )
    return with_fences(quartiles_df, k)


def remove_outliers(
    df: DataFrame,
    measures: Sequence[str],
    k: float = TUKEY_K,
    fences_from: str | None = None,
) -> DataFrame:
    """Keep rows whose measures all lie strictly between their fences. Rows with a missing measure are dropped.

    All fences are computed before filtering, so the order of the measures does not matter. If ``fences_from`` is
    set, that column's fences are applied to every measure.
    """
    fences_by_measure = {
        row.measure: row
        for row in compute_fences(
            df, [fences_from] if fences_from else measures, k=k
        ).collect()
    }
    for measure in measures:
        fences = fences_by_measure[fences_from or measure]
        df = (
            filter_between(df, measure, fences.lower_fence, fences.upper_fence)
            if fences.n
            else df.filter("false")
        )
    return df


def flag_group_outliers(
    df: DataFrame,
    measure: str,
    by: Sequence[str],
    k: float = TUKEY_K,
    rank_error: float | None = None,
) -> DataFrame:
    """Add each group's q1 and q3 to its rows, plus an ``is_outlier`` flag for values on or outside its fences.

    Rows with a missing measure or group are dropped. If ``rank_error`` is set, the quartiles are approximated in a
    single pass, with a rank error of at most that fraction of the group's rows.
    """
    complete_df = drop_incomplete_rows(df, [*by, measure])
    if rank_error is None:
        fences = compute_fences(complete_df, [measure], by, k)
    else:
        fences = with_fences(
            estimate_group_quartiles(complete_df, measure, by, rank_error), k
        )
    # Approximate quartiles are non-deterministic, so materialize them to give every row of a group the same values.
    fences = materialize_with_metrics(
        fences.selectExpr(
            *sql.names(by), "q1", "q3", "lower_fence AS _lower", "upper_fence AS _upper"
        )
    )
    is_inlier = f"{sql.name(measure)} > _lower AND {sql.name(measure)} < _upper"
    return broadcast_or_salted_join(
        complete_df, fences.table, by, fences.n_bytes
    ).selectExpr(*sql.names(df.columns), "q1", "q3", f"NOT ({is_inlier}) AS is_outlier")


@dataclass(frozen=True)
class TrimPass:
    pass_no: int
    n_before: int
    n_after: int
    lower_fence: float
    upper_fence: float


@dataclass(frozen=True)
class TrimResult:
    """The rows remaining after iterative trimming, and a log with one row per pass."""

    rows: DataFrame
    passes: DataFrame


def trim_until_stable(df: DataFrame, measure: str, k: float = TUKEY_K) -> TrimResult:
    """Remove outliers iteratively until a pass removes no rows or no rows remain.

    The remaining values always form a contiguous range in sorted order. The distinct values are therefore counted
    and sorted once, and each pass only looks up the quartile positions and the new bounds of the range.
    """
    values_df = drop_incomplete_rows(df, [measure]).selectExpr(
        f"{sql.number(df, measure)} AS value"
    )
    cumulative_df = running_total(
        aggregate(values_df, ["value"], {"n": "count(*)"}),
        {"value": "asc"},
        "stop",
        weight="n",
    )
    positions = materialize_with_metrics(
        cumulative_df.selectExpr("value", "stop - n AS start", "stop"),
        total="coalesce(max(stop), 0)",
    )

    passes: list[TrimPass] = []
    remaining = range(positions.figures["total"])
    while remaining and (not passes or passes[-1].n_after < passes[-1].n_before):
        q1, q3 = _quartiles_in_range(positions.table, remaining)
        lower = q1 - k * (q3 - q1)
        upper = q3 + k * (q3 - q1)
        inlier_range = _range_between_fences(positions.table, remaining, lower, upper)
        passes.append(
            TrimPass(len(passes) + 1, len(remaining), len(inlier_range), lower, upper)
        )
        remaining = inlier_range

    lower_bound = max((trim_pass.lower_fence for trim_pass in passes), default=None)
    upper_bound = min((trim_pass.upper_fence for trim_pass in passes), default=None)
    schema = "pass_no INT, n_before BIGINT, n_after BIGINT, lower_fence DOUBLE, upper_fence DOUBLE"
    passes_df = create_literal_df(
        df.sparkSession, [asdict(trim_pass) for trim_pass in passes], schema
    )
    return TrimResult(filter_between(df, measure, lower_bound, upper_bound), passes_df)


def _quartiles_in_range(positions_df: DataFrame, position_range: range) -> list[float]:
    ranks = [
        position_range.start + (len(position_range) - 1) * probability
        for probability in (0.25, 0.75)
    ]
    predicate = " OR ".join(
        f"(start <= {math.ceil(rank)} AND stop > {math.floor(rank)})" for rank in ranks
    )
    neighbor_rows = positions_df.filter(predicate).collect()

    def value_at(position: int) -> float:
        return next(
            row.value for row in neighbor_rows if row.start <= position < row.stop
        )

    def interpolate(rank: float) -> float:
        lower = value_at(math.floor(rank))
        upper = value_at(math.ceil(rank))
        return lower + (upper - lower) * (rank - math.floor(rank))

    return [interpolate(rank) for rank in ranks]


def _range_between_fences(
    positions_df: DataFrame, position_range: range, lower: float, upper: float
) -> range:
    too_low = f"value <= {sql.double(lower)}"
    too_high = f"value >= {sql.double(upper)}"
    outliers_df = positions_df.filter(
        f"start >= {position_range.start} AND stop <= {position_range.stop} AND ({too_low} OR {too_high})"
    )
    start, stop = outliers_df.selectExpr(
        f"coalesce(max(IF({too_low}, stop, NULL)), {position_range.start})",
        f"coalesce(min(IF({too_high}, start, NULL)), {position_range.stop})",
    ).first()
    return range(start, stop)
