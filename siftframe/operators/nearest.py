"""Assign points to their nearest center. Ties go to the lowest index, and points with a missing coordinate get nulls.

Typical models are expressed in SQL, which Spark compiles. Models with many centers and features would generate more
code than the JVM compiles, so their distances are computed with NumPy on Arrow batches instead.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, inline, lit

from siftframe.functions import sql
from siftframe.functions.literals import nested_literal
from siftframe.operators.reshaping import with_expressions

# Maximum number of terms (centers times features) to express in SQL before falling back to NumPy.
MAX_SQL_TERMS = 33


def with_nearest_center(
    df: DataFrame,
    point: Sequence[str],
    centers: np.ndarray,
    cluster: str,
    distance_col: str,
) -> DataFrame:
    """Add the index of the nearest center and the squared distance to it. ``point`` lists the coordinate columns."""
    if centers.size > MAX_SQL_TERMS:
        return _assign_with_numpy(
            df, point, {0: centers}, lit(0), cluster, distance_col
        )
    center_exprs = [
        [sql.double(coordinate) for coordinate in center] for center in centers
    ]
    return _assign_with_sql(df, point, center_exprs, cluster, distance_col)


def with_nearest_center_per_fit(
    df: DataFrame,
    point: Sequence[str],
    centers_by_fit: Mapping[int, np.ndarray],
    fit_col: str,
    cluster: str,
    distance_col: str,
) -> DataFrame:
    """Apply :func:`with_nearest_center` for several fits, returning one row per input row and fit ID (``fit_col``).

    The centers are passed as data rather than inlined as constants, so every iteration reuses the same generated code.
    """
    n_features = len(point)
    max_centers = max(len(centers) for centers in centers_by_fit.values())
    if n_features * max_centers > MAX_SQL_TERMS:
        exploded_df = df.withColumn(fit_col, explode(lit(list(centers_by_fit))))
        return _assign_with_numpy(
            exploded_df, point, centers_by_fit, col(fit_col), cluster, distance_col
        )

    fit_rows = [
        {fit_col: fit_id, "_centers": centers.ravel().tolist()}
        for fit_id, centers in centers_by_fit.items()
    ]
    exploded_df = df.select(
        "*",
        inline(
            nested_literal(
                fit_rows, f"ARRAY<STRUCT<{fit_col} INT, _centers ARRAY<DOUBLE>>>"
            )
        ),
    )
    # For fits with fewer than max_centers centers, out-of-range lookups return null and are never selected as nearest.
    center_exprs = [
        [f"get(_centers, {i * n_features + axis})" for axis in range(n_features)]
        for i in range(max_centers)
    ]
    return _assign_with_sql(
        exploded_df, point, center_exprs, cluster, distance_col
    ).drop("_centers")


def _assign_with_sql(
    df: DataFrame,
    point: Sequence[str],
    centers: Sequence[Sequence[str]],
    cluster: str,
    distance_col: str,
) -> DataFrame:
    if not centers:
        return with_expressions(
            df, {cluster: "CAST(NULL AS INT)", distance_col: sql.double(None)}
        )
    distance_exprs = {
        f"_distance{i}": sql.sum_terms(
            [
                f"pow({sql.name(column)} - {coordinate}, 2)"
                for column, coordinate in zip(point, center)
            ]
        )
        for i, center in enumerate(centers)
    }
    distances_df = with_expressions(
        with_expressions(df, distance_exprs),
        {"_least": f"least({', '.join(distance_exprs)}, NULL)"},
    )
    when_clauses = " ".join(
        f"WHEN {name} THEN {i}" for i, name in enumerate(distance_exprs)
    )
    return with_expressions(
        distances_df,
        {cluster: f"CASE _least {when_clauses} END", distance_col: "_least"},
    ).drop("_least", *distance_exprs)


def _assign_with_numpy(
    df: DataFrame,
    point: Sequence[str],
    centers_by_fit: Mapping[int, np.ndarray],
    fit_id_expr: Column,
    cluster: str,
    distance_col: str,
) -> DataFrame:
    """Assign points to their nearest center with an Arrow UDF.

    Executors need NumPy and PyArrow but not this library, because the UDF is serialized with the query.
    """

    @arrow_udf("cluster INT, distance DOUBLE")
    def find_nearest_center(fit_ids: pa.Array, *coord_arrays: pa.Array) -> pa.Array:
        points = np.column_stack(
            [array.to_numpy(zero_copy_only=False) for array in coord_arrays]
        )
        labels = np.zeros(len(points), np.int32)
        min_distances = np.full(len(points), np.inf)
        for fit_id, centers in centers_by_fit.items():
            row_indices = np.flatnonzero(fit_ids.to_numpy() == fit_id)
            fit_points = points[row_indices]
            for label, center in enumerate(centers):
                squared_distances = np.square(fit_points - center).sum(axis=1)
                is_closer = squared_distances < min_distances[row_indices]
                (
                    labels[row_indices[is_closer]],
                    min_distances[row_indices[is_closer]],
                ) = (label, squared_distances[is_closer])
        null_mask = np.isinf(min_distances)
        fields = [
            pa.array(labels, mask=null_mask),
            pa.array(min_distances, mask=null_mask),
        ]
        return pa.StructArray.from_arrays(fields, ["cluster", "distance"])

    assigned_df = df.withColumn(
        "_nearest", find_nearest_center(fit_id_expr, *sql.names(point))
    )
    return with_expressions(
        assigned_df, {cluster: "_nearest.cluster", distance_col: "_nearest.distance"}
    ).drop("_nearest")
