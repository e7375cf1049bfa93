"""Euclidean k-means implemented as a series of Spark aggregations.

MLlib fits one k from one random initialization per run, and its result depends on the partitioning. An elbow curve
with restarts would scan the data hundreds of times. This module deduplicates the points once, runs restarts on a small
grid-based coreset, and advances every k by one step of Lloyd's algorithm in a single aggregation over all points.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from siftframe.functions import sql
from siftframe.operators.filters import drop_incomplete_rows
from siftframe.operators.nearest import with_nearest_center, with_nearest_center_per_fit
from siftframe.operators.reshaping import aggregate, with_expressions, project
from siftframe.operators.scaling import ColumnScale, Scaling
from siftframe.operators.seeding import starting_centers
from siftframe.runtime.concurrency import run_concurrently
from siftframe.runtime.workspace import materialize_with_metrics

MAX_ITERATIONS = 300

# A fit has converged once the sum of squared center shifts is at most this fraction of the mean feature variance.
TOLERANCE = 1e-4

# Maximum size of the coreset used for initialization, and its target minimum number of points per cluster.
SUMMARY_SIZE = 4096
SUMMARY_POINTS_PER_CLUSTER = 16


@dataclass(frozen=True)
class Points:
    """Deduplicated points without missing features, stored as ``x0``, ``x1``, ... with their row count as ``weight``.

    The coordinates, their ``mean`` and the mean per-feature ``variance`` are all measured after applying ``scaling``.
    """

    table: DataFrame
    n_distinct: int
    scaling: Scaling
    mean: np.ndarray
    variance: float

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str], standardize: bool) -> "Points":
        features_df = project(
            drop_incomplete_rows(df, features),
            {feature: sql.number(df, feature) for feature in features},
        )
        results = run_concurrently(
            df.sparkSession,
            {
                "distinct": lambda: materialize_with_metrics(
                    aggregate(features_df, features, {"_weight": "count(*)"})
                ),
                "moments": lambda: Scaling.standard(features_df, features).columns,
            },
        )
        distinct = results["distinct"]
        moments = results["moments"]
        identity = {
            name: ColumnScale(0.0, 1.0, stats.min_value, stats.max_value)
            for name, stats in moments.items()
        }
        # Standardized points have mean 0 and standard deviation 1; unscaled points keep their original moments.
        scaling, scaled_moments = (
            (moments, identity) if standardize else (identity, moments)
        )

        coord_exprs = {f"x{i}": sql.name(feature) for i, feature in enumerate(features)}
        points_df = project(
            Scaling(scaling).transform(distinct.table),
            {**coord_exprs, "weight": "_weight"},
        )
        mean = np.array([stats.offset or 0.0 for stats in scaled_moments.values()])
        variance = np.mean(
            [
                stats.scale**2 * (stats.min_value != stats.max_value)
                for stats in scaled_moments.values()
            ]
        )
        return cls(points_df, distinct.n_rows, Scaling(scaling), mean, float(variance))

    @property
    def axes(self) -> list[str]:
        return self.table.columns[:-1]


@dataclass(frozen=True)
class KMeansResult:
    """Cluster centers, with each cluster's row count and inertia (sum of squared distances to its center)."""

    centers: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray
    n_iterations: int

    @property
    def inertia(self) -> float:
        return float(self.inertias.sum())


def fit_kmeans(
    points: Points, k_values: Sequence[int], seed: int = 0, tolerance: float = TOLERANCE
) -> dict[int, KMeansResult]:
    """Fit k-means for all ``k_values`` together. A k above the number of distinct points gets one center per point."""
    if not all(1 <= k <= SUMMARY_SIZE for k in k_values):
        raise ValueError(f"Every k must lie from 1 to {SUMMARY_SIZE}: {list(k_values)}")
    if points.n_distinct == 0:
        return dict.fromkeys(
            k_values,
            KMeansResult(
                np.empty((0, len(points.axes))), np.empty(0, int), np.empty(0), 0
            ),
        )

    coreset, weights = _build_coreset(
        points,
        seed,
        on_grid=points.n_distinct > SUMMARY_POINTS_PER_CLUSTER * max(k_values),
    )
    if len(coreset) < min(
        points.n_distinct, SUMMARY_POINTS_PER_CLUSTER * max(k_values), SUMMARY_SIZE
    ):
        coreset, weights = _build_coreset(points, seed, on_grid=False)
    active_centers = {
        k: starting_centers(coreset, weights, min(k, len(coreset)), seed)
        for k in k_values
    }

    results = {}
    for iteration in range(1, MAX_ITERATIONS + 1):
        for k, step in _lloyd_step(points, active_centers).items():
            # The initial centers are based only on the coreset, so update every fit at least once on the full data.
            within_tolerance = (
                iteration > 1
                and ((step.means - active_centers[k]) ** 2).sum()
                <= tolerance * points.variance
            )
            has_converged = within_tolerance and step.sizes.all()
            if has_converged or iteration == MAX_ITERATIONS:
                if not has_converged:
                    warnings.warn(
                        f"k-means with k = {k} has not settled after {iteration} iterations.",
                        stacklevel=2,
                    )
                results[k] = KMeansResult(
                    active_centers.pop(k), step.sizes, step.inertias, iteration
                )
            else:
                active_centers[k] = (
                    step.means
                    if step.sizes.all()
                    else _relocate_empty_cluster(points, step)
                )
        if not active_centers:
            break
    return {k: results[k] for k in k_values}


def refine_centers(
    points: Points, centers: np.ndarray, max_iterations: int = MAX_ITERATIONS
) -> KMeansResult:
    """Run Lloyd's algorithm from the given centers until the cluster assignments stop changing.

    Cluster indices are preserved, ties go to the lowest index, and an empty cluster keeps its center.
    """
    if len(centers) == 0:
        return KMeansResult(
            np.empty((0, len(points.axes))), np.empty(0, int), np.empty(0), 0
        )
    previous_fingerprints = None
    for iteration in range(1, max_iterations + 1):
        step = _lloyd_step(points, {0: centers})[0]
        if step.fingerprints == previous_fingerprints or iteration == max_iterations:
            break
        centers = step.means
        previous_fingerprints = step.fingerprints
    # Moving a center to its cluster mean reduces the inertia by the cluster size times the squared shift.
    inertias = step.inertias - step.sizes * ((step.means - centers) ** 2).sum(axis=1)
    return KMeansResult(step.means, step.sizes, np.maximum(inertias, 0), iteration)


@dataclass(frozen=True)
class _LloydStepResult:
    """Per-cluster statistics from one assignment step. Equal fingerprints indicate identical cluster membership."""

    means: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray
    fingerprints: dict[int, int]


def _lloyd_step(
    points: Points, centers_by_fit: Mapping[int, np.ndarray]
) -> dict[int, _LloydStepResult]:
    """Assign points to clusters for all fits in a single scan, shuffling one row per cluster and task."""
    coord_cols = points.axes
    assigned_df = with_nearest_center_per_fit(
        points.table, coord_cols, centers_by_fit, "fit", "cluster", "distance"
    )
    aggs = {
        "size": "sum(weight)",
        "mean": f"array({', '.join(f'sum(weight * {column}) / sum(weight)' for column in coord_cols)})",
        "inertia": "sum(weight * distance)",
        "fingerprint": f"bit_xor(xxhash64({', '.join(coord_cols)}))",
    }

    steps = {
        fit_id: _LloydStepResult(
            centers.astype(float),
            np.zeros(len(centers), int),
            np.zeros(len(centers)),
            {},
        )
        for fit_id, centers in centers_by_fit.items()
    }
    for fit_id, cluster, size, mean, inertia, fingerprint in aggregate(
        assigned_df, ["fit", "cluster"], aggs
    ).collect():
        step = steps[fit_id]
        step.means[cluster], step.sizes[cluster], step.inertias[cluster] = (
            mean,
            size,
            inertia,
        )
        step.fingerprints[cluster] = fingerprint
    return steps


def _relocate_empty_cluster(points: Points, step: _LloydStepResult) -> np.ndarray:
    """Move the center of one empty cluster to the point farthest from its nearest center."""
    assigned_df = with_nearest_center(
        points.table, points.axes, step.means, "cluster", "distance"
    )
    centers = step.means.copy()
    centers[step.sizes.argmin()] = (
        assigned_df.orderBy(desc("distance"), *points.axes).select(*points.axes).first()
    )
    return centers


def _build_coreset(
    points: Points, seed: int, on_grid: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most ``SUMMARY_SIZE`` weighted points that approximate the data's k-means cost, for initialization.

    With ``on_grid``, points are first merged by grid cell. If too many remain, they are downsampled by priority
    sampling (Duffield, Lund and Thorup, 2007), favoring points with a high weight or far from the mean, as in a
    lightweight coreset (Bachem, Lucic and Krause, 2018).
    """
    coord_cols = points.axes
    cell_cols = [f"place{i}" for i in range(len(coord_cols))]
    if on_grid:
        spacing = math.sqrt(points.variance) * min(
            4 / SUMMARY_SIZE ** (1 / len(coord_cols)), 0.5
        )
        cell_size = sql.double(2.0 ** round(math.log2(spacing)))
        binned_df = with_expressions(
            points.table,
            {
                cell: f"rint({column} / {cell_size})"
                for cell, column in zip(cell_cols, coord_cols)
            },
        )
        centroid_aggs = {
            column: f"sum(weight * {column}) / sum(weight)" for column in coord_cols
        }
        candidates_df = aggregate(
            binned_df, cell_cols, {**centroid_aggs, "weight": "sum(weight)"}
        )
    else:
        candidates_df = with_expressions(points.table, dict(zip(cell_cols, coord_cols)))

    squared_distance = sql.sum_terms(
        [
            f"pow({column} - {sql.double(mean)}, 2)"
            for column, mean in zip(coord_cols, points.mean)
        ]
    )
    importance = f"weight * (1 + {squared_distance} / {sql.double(len(coord_cols) * points.variance or 1)})"
    uniform = f"(shiftrightunsigned({sql.seeded_hash(candidates_df, cell_cols, seed)}, 11) + 1) / pow(2, 53)"
    priority = f"{importance} / ({uniform})"
    scored_df = candidates_df.selectExpr(
        *coord_cols, "weight", f"{importance} AS importance", f"{priority} AS priority"
    )
    top_points = np.array(
        scored_df.orderBy(desc("priority")).limit(SUMMARY_SIZE + 1).collect(),
        dtype=float,
    )

    threshold = top_points[SUMMARY_SIZE, -1] if len(top_points) > SUMMARY_SIZE else 0.0
    *coordinates, weight, importance, _ = top_points[:SUMMARY_SIZE].T
    return np.array(coordinates).T, weight * np.maximum(1, threshold / importance)
