"""Statistics for box, letter-value, violin and swarm plots, per measure and group."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from siftframe.functions import sql
from siftframe.operators.filters import drop_incomplete_rows
from siftframe.operators.joins import broadcast_or_salted_join
from siftframe.operators.outliers import TUKEY_K, with_fences
from siftframe.operators.quantiles import STATISTICS, describe, summarize
from siftframe.operators.reshaping import aggregate, melt
from siftframe.operators.sampling import sample_per_group
from siftframe.runtime.workspace import materialize, materialize_with_metrics

# The median plus the lower and upper tail probabilities 1/4, 1/8, ..., deep enough for a group of 2^51 values.
MAX_DEPTH = 48
LETTER_TAILS = tuple(2.0 ** -(depth + 1) for depth in range(1, MAX_DEPTH + 1))
LETTER_POINTS = (0.5, *LETTER_TAILS, *(1 - tail for tail in LETTER_TAILS))

# Beyond this many bandwidths a Gaussian kernel underflows to zero in double precision.
KERNEL_CUTOFF = 39
MIN_DENSITY = 1e-100


def box_plot_stats(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = (), k: float = TUKEY_K
) -> DataFrame:
    """Return the :func:`describe` statistics plus whisker_low, whisker_high, n_low_outliers and n_high_outliers.

    The whiskers are the most extreme values within the fences, inclusive.
    """
    keys = [*by, "measure"]
    stats = materialize_with_metrics(with_fences(describe(df, measures, by), k))
    fences_df = stats.table.selectExpr(*sql.names(keys), "lower_fence", "upper_fence")
    inlier_value = "IF(_value BETWEEN lower_fence AND upper_fence, _value, NULL)"
    whiskers_df = aggregate(
        broadcast_or_salted_join(
            _melt_non_missing(df, measures, by), fences_df, keys, stats.n_bytes
        ),
        keys,
        {
            "whisker_low": f"min({inlier_value})",
            "whisker_high": f"max({inlier_value})",
            "_n_low": "count_if(_value < lower_fence)",
            "_n_high": "count_if(_value > upper_fence)",
        },
    )
    return stats.table.join(whiskers_df, keys, "left").selectExpr(
        *sql.names(keys),
        "n",
        *STATISTICS,
        "whisker_low",
        "whisker_high",
        "coalesce(_n_low, 0) AS n_low_outliers",
        "coalesce(_n_high, 0) AS n_high_outliers",
    )


def letter_value_summary(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a summary that can be passed to both :func:`format_letter_values` and ``format_description``."""
    return materialize(summarize(df, measures, by, LETTER_POINTS).filter("n > 0"))


def format_letter_values(summary_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return n, lower_value, upper_value, median and the measure's overall_mean per measure, group and depth.

    Depth 1 holds the quartiles and each further depth halves the tail probability, down to depth floor(log2 n) - 3,
    where about eight values remain outside (Hofmann, Wickham and Kafadar, 2017).
    """
    overall_means_df = aggregate(
        summary_df, ["measure"], {"overall_mean": "sum(n * mean) / sum(n)"}
    )
    floor_log2 = "length(bin(n)) - 1"
    tail_probability = "1 / shiftleft(2L, depth)"
    return (
        summary_df.join(broadcast(overall_means_df), "measure")
        .selectExpr(
            "*", f"explode(sequence(1, greatest(1, {floor_log2} - 3))) AS depth"
        )
        .selectExpr(
            "measure",
            *sql.names(by),
            "depth",
            "n",
            f"quantiles[{tail_probability}] AS lower_value",
            f"quantiles[1 - {tail_probability}] AS upper_value",
            "quantiles[0.5D] AS median",
            "overall_mean",
        )
    )


def letter_value_table(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute letter values (successive tail quantiles) per measure and group; see :func:`format_letter_values`."""
    return format_letter_values(letter_value_summary(df, measures, by), by)


def scott_bandwidth(std: str, n: str) -> str:
    """Return a SQL expression for the kernel bandwidth under Scott's rule (Scott, 1992)."""
    return f"{std} * pow({n}, -0.2D)"


def kernel_densities(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    grid_size: int = 100,
    grid_padding: float = 2.0,
) -> DataFrame:
    """Estimate Gaussian kernel densities, returning n, bandwidth, grid_value and density per measure, group and grid_no.

    The grid extends ``grid_padding`` bandwidths beyond each group's minimum and maximum. Groups with fewer than two
    distinct values produce no rows. No sampling is used: duplicate values are pre-aggregated into counts, and each
    kernel is evaluated only at the grid points within its cutoff.
    """
    keys = ["measure", *by]
    values_df = _melt_non_missing(df, measures, by)
    bandwidth = scott_bandwidth(
        sql.stable_dispersion("stddev_samp", "_value"), "count(*)"
    )
    margin = f"{sql.double(grid_padding)} * {bandwidth}"
    grid_width = f"max(_value) - min(_value) + 2 * {margin}"
    grid_aggs = {
        "_start": f"min(_value) - {margin}",
        "_step": f"({grid_width}) / {grid_size - 1}",
    }
    kde_params = materialize_with_metrics(
        aggregate(
            values_df, keys, {"n": "count(*)", "bandwidth": bandwidth, **grid_aggs}
        ).filter("bandwidth > 0")
    )

    grid_value = "_start + grid_no * _step"
    first_index = (
        f"greatest(floor((_value - {KERNEL_CUTOFF} * bandwidth - _start) / _step), 0)"
    )
    last_index = f"least(ceil((_value + {KERNEL_CUTOFF} * bandwidth - _start) / _step), {grid_size - 1})"
    kernels_df = (
        broadcast_or_salted_join(
            aggregate(values_df, [*keys, "_value"], {"_copies": "count(*)"}),
            kde_params.table,
            keys,
            kde_params.n_bytes,
        )
        .selectExpr(
            "*",
            f"explode(sequence(CAST({first_index} AS INT), CAST({last_index} AS INT))) AS grid_no",
        )
        .selectExpr(
            *sql.names(keys),
            "grid_no",
            "_copies",
            f"({grid_value} - _value) / bandwidth AS _z",
        )
    )
    kernel_sums_df = aggregate(
        kernels_df, [*keys, "grid_no"], {"_sum": "sum(_copies * exp(-_z * _z / 2))"}
    )

    density = f"_sum / (n * bandwidth * {sql.double(math.sqrt(2 * math.pi))})"
    return (
        kde_params.table.selectExpr(
            "*", f"explode(sequence(0, {grid_size - 1})) AS grid_no"
        )
        .join(kernel_sums_df, [*keys, "grid_no"], "left")
        .selectExpr(
            *sql.names(keys),
            "grid_no",
            "n",
            "bandwidth",
            f"{grid_value} AS grid_value",
            f"IF({density} >= {sql.double(MIN_DENSITY)}, {density}, 0D) AS density",
        )
    )


def sample_swarm_points(
    df: DataFrame,
    key: Sequence[str],
    measures: Sequence[str],
    by: Sequence[str] = (),
    n: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``n`` values per measure and group, few enough to plot individually.

    Each row has its key, draw_no and value, the group size before sampling (n_group), and the measure's overall_mean.
    """
    id_cols = list(dict.fromkeys([*by, *key]))
    values_df = melt(drop_incomplete_rows(df, by), id_cols, measures).filter(
        "value IS NOT NULL"
    )
    sample_df = sample_per_group(
        values_df, key, ["measure", *by], n, seed, {"_sum": "sum(value)"}
    )
    group_totals_df = sample_df.filter("draw_no = 1")
    overall_means_df = aggregate(
        group_totals_df, ["measure"], {"overall_mean": "sum(_sum) / sum(n_group)"}
    )
    return sample_df.join(broadcast(overall_means_df), "measure").selectExpr(
        "measure", *sql.names(id_cols), "draw_no", "value", "n_group", "overall_mean"
    )


def _melt_non_missing(
    df: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    return melt(drop_incomplete_rows(df, by), by, measures, value="_value").filter(
        "_value IS NOT NULL"
    )
