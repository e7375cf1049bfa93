"""Approximate profiling with mergeable sketches: one scan, known error bounds, and only sketches are shuffled.

A scan with a million tasks produces a million sketches, too many for a single task to merge. They are therefore
merged in two stages: first into a few hundred partial sketches, then into one.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from siftframe.functions import sql
from siftframe.functions.literals import create_literal_df
from siftframe.operators.filters import drop_incomplete_rows
from siftframe.operators.reshaping import aggregate, melt_as_text
from siftframe.runtime.workspace import materialize_with_metrics

N_PARTIAL_SKETCHES = 256

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
HYPERLOGLOG_BITS = 14

# A frequent-items sketch that tracks m of n values overcounts by at most FREQUENT_ITEMS_ERROR * n / m.
FREQUENT_ITEMS_ERROR = 3.5

# The rank error of a KLL sketch of size k (Karnin, Lang and Liberty, 2016) exceeds KLL_ERROR * n / k for fewer than
# one in a thousand quantiles.
KLL_ERROR = 4


def build_partial_sketches(
    df: DataFrame, by: Sequence[str], sketches: Mapping[str, str]
) -> DataFrame:
    """Pre-aggregate the named SQL aggregates into at most ``N_PARTIAL_SKETCHES`` rows per group, to be merged later."""
    return aggregate(
        df.selectExpr("*", f"spark_partition_id() % {N_PARTIAL_SKETCHES} AS _branch"),
        [*by, "_branch"],
        sketches,
    )


def estimate_group_quartiles(
    df: DataFrame, measure: str, by: Sequence[str], rank_error: float
) -> DataFrame:
    """Estimate q1 and q3 per group, with a rank error of at most ``rank_error`` times the group's value count."""
    sketch = f"kll_sketch_agg_double({sql.number(df, measure)}, {_kll_k_for_error(rank_error)})"
    partials_df = build_partial_sketches(
        drop_incomplete_rows(df, [*by, measure]), by, {"_sketch": sketch}
    )
    return aggregate(
        partials_df,
        by,
        {
            "q1": _kll_quantile_sql(0.25, rank_error),
            "q3": _kll_quantile_sql(0.75, rank_error),
        },
    )


def estimate_description(
    df: DataFrame, measures: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Compute summary statistics like ``describe``, with quartiles accurate to a relative rank of ``rank_error``."""
    partials_df = _aggregate_by_column_and_bucket(
        df,
        {measure: sql.number(df, measure) for measure in measures},
        _moments="struct(count({0}) AS n, avg({0}) AS mean, var_pop({0}) AS variance,"
        " min({0}) AS low, max({0}) AS high)",
        _sketch=f"kll_sketch_agg_double({{0}}, {_kll_k_for_error(rank_error)})",
    )
    n = "coalesce(sum(_moments.n), 0)"
    min_value = "min(_moments.low)"
    max_value = "max(_moments.high)"
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    merged_df = aggregate(
        partials_df,
        ["column_name"],
        {
            "n": n,
            "mean": f"IF({min_value} = {max_value}, {min_value}, try_divide(sum(_moments.n * _moments.mean), {n}))",
            "min_value": min_value,
            "max_value": max_value,
            "_parts": "collect_list(IF(_moments.n > 0, _moments, NULL))",
            **{
                name: f"IF({n} > 0, {_kll_quantile_sql(quantile, rank_error)}, NULL)"
                for name, quantile in quartiles.items()
            },
        },
    )
    sum_of_squares = "aggregate(_parts, 0D, (total, part) -> total + part.n * (part.variance + pow(part.mean - mean, 2)))"
    std = f"CASE WHEN n < 2 THEN NULL WHEN min_value = max_value THEN 0D ELSE sqrt({sum_of_squares} / (n - 1)) END AS std"
    return merged_df.selectExpr(
        "column_name AS measure", "n", "mean", std, "min_value", *quartiles, "max_value"
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact n_present and a HyperLogLog distinct_estimate, capped at n_present."""
    hashes = {
        column: f"IF({sql.is_not_missing(df, column)}, xxhash64({sql.name(column)}), NULL)"
        for column in df.columns
    }
    partials_df = _aggregate_by_column_and_bucket(
        df,
        hashes,
        _n="count({0})",
        _sketch=f"hll_sketch_agg({{0}}, {HYPERLOGLOG_BITS})",
    )
    n_present = "coalesce(sum(_n), 0)"
    estimate = f"least(hll_sketch_estimate(hll_union_agg(_sketch)), {n_present})"
    return aggregate(
        partials_df,
        ["column_name"],
        {"n_present": n_present, "distinct_estimate": estimate},
    )


def estimate_top_values(
    df: DataFrame, columns: Sequence[str], n: int = 10, count_error: float = 0.0005
) -> DataFrame:
    """Estimate the ``n`` most frequent values per column: column_name, place, value_text, n_estimate and n_present.

    Each count is accurate to within ``count_error`` times n_present. The sketch reports only values whose frequency
    exceeds that error. If it reports too few, the remaining counts are all within the error of each other, so the
    result is filled from a small hash-based sample of those values, counted exactly.
    """
    values_df = melt_as_text(df, [], columns, "column_name", "value_text").filter(
        "value_text IS NOT NULL"
    )
    max_items_tracked = max(n, math.ceil(FREQUENT_ITEMS_ERROR / count_error))
    sketches = {
        "_n": "count(*)",
        "_items": f"approx_top_k_accumulate(value_text, {max_items_tracked})",
        "_distinct": "hll_sketch_agg(xxhash64(value_text))",
    }
    aggregations = {
        "n_present": "sum(_n)",
        "_top": f"approx_top_k_estimate(approx_top_k_combine(_items, {max_items_tracked}), {n})",
        "_n_distinct": "hll_sketch_estimate(hll_union_agg(_distinct))",
    }
    is_incomplete = f"size(_top) < {n} AND aggregate(_top, 0L, (total, top) -> total + top.count) != n_present"
    merged_df = aggregate(
        build_partial_sketches(values_df, ["column_name"], sketches),
        ["column_name"],
        aggregations,
    )
    column_stats = materialize_with_metrics(
        merged_df, n_short=f"count_if({is_incomplete})"
    )

    candidates_df = column_stats.table.selectExpr(
        "column_name", "n_present", "inline(_top) AS (value_text, n_estimate)"
    )
    if column_stats.figures["n_short"]:
        is_sampled = (
            f"(xxhash64(value_text) / pow(2, 64) + 0.5D) * _n_distinct <= {4 * n + 200}"
        )
        sampled_df = values_df.join(
            broadcast(column_stats.table.filter(is_incomplete)), "column_name"
        ).filter(f"{is_sampled} AND NOT array_contains(_top.item, value_text)")
        exact_counts_df = aggregate(
            sampled_df,
            ["column_name", "n_present", "value_text"],
            {"n_estimate": "count(*)"},
        )
        candidates_df = candidates_df.unionByName(exact_counts_df)
    rank_expr = "row_number() OVER (PARTITION BY column_name ORDER BY n_estimate DESC, value_text) AS place"
    return candidates_df.selectExpr(
        "column_name", rank_expr, "value_text", "n_estimate", "n_present"
    ).filter(f"place <= {n}")


def _aggregate_by_column_and_bucket(
    df: DataFrame, value_exprs: Mapping[str, str], **agg_templates: str
) -> DataFrame:
    """Return one row of partial aggregates per column and bucket, plus a null placeholder so every column appears.

    ``{0}`` in each template is replaced with the column's value expression.
    """
    structs = []
    for column, value_expr in value_exprs.items():
        fields = [
            f"{template.format(value_expr)} AS {name}"
            for name, template in agg_templates.items()
        ]
        structs.append(
            f"struct({sql.text(column)} AS column_name, {', '.join(fields)})"
        )
    partials_df = build_partial_sketches(
        df, [], {"_columns": f"array({', '.join(structs)})"}
    ).selectExpr("inline(_columns)")
    placeholders_df = create_literal_df(
        df.sparkSession,
        [{"column_name": column} for column in value_exprs],
        "column_name STRING",
    )
    return partials_df.unionByName(placeholders_df, allowMissingColumns=True)


def _kll_k_for_error(rank_error: float) -> int:
    return max(math.ceil(KLL_ERROR / rank_error), 8)


def _kll_quantile_sql(quantile: float, rank_error: float) -> str:
    merged_sketch = f"kll_merge_agg_double(_sketch, {_kll_k_for_error(rank_error)})"
    return f"kll_sketch_get_quantile_double({merged_sketch}, {sql.double(quantile)})"
