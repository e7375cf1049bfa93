"""Initialize k-means centres from a weighted summary of a few thousand points."""

import math

import numpy as np

N_STARTS = 12
MAX_STEPS = 100

# Convergence tolerances on the relative cost improvement: loose for comparing restarts, tight for refining the best.
ROUGH, FINE = 3e-4, 1e-7


def starting_centers(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the sorted centres from the best of several greedy k-means++ runs (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng([seed, k])
    runs = [
        _run_weighted_lloyd(
            points, weights, _init_kmeans_plus_plus(points, weights, k, rng), ROUGH
        )
        for _ in range(N_STARTS)
    ]
    _, best_centers = min(runs, key=lambda run: run[0])
    _, centers = _run_weighted_lloyd(points, weights, best_centers, FINE)
    return centers[np.lexsort(centers.T[::-1])]


def _squared_distances(centers: np.ndarray, points: np.ndarray) -> np.ndarray:
    return sum(
        (center_coords[:, None] - point_coords) ** 2
        for center_coords, point_coords in zip(centers.T, points.T)
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    center_indices = [rng.choice(len(points), p=weights / weights.sum())]
    costs = weights * _squared_distances(points[center_indices], points)[0]
    while len(center_indices) < k and costs.any():
        candidates = rng.choice(
            len(points), size=2 + int(math.log(k)), p=costs / costs.sum()
        )
        candidate_costs = np.minimum(
            costs, weights * _squared_distances(points[candidates], points)
        )
        best_index = candidate_costs.sum(axis=1).argmin()
        center_indices.append(candidates[best_index])
        costs = candidate_costs[best_index]
    return points[center_indices]


def _run_weighted_lloyd(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray, tolerance: float
) -> tuple[float, np.ndarray]:
    cost = math.inf
    for _ in range(MAX_STEPS):
        distances = _squared_distances(centers, points)
        cost, previous_cost = weights @ distances.min(axis=0), cost
        if cost >= previous_cost * (1 - tolerance):
            break
        assignments = distances.argmin(axis=0)
        cluster_weights = np.bincount(assignments, weights, len(centers))[:, None]
        weighted_sums = np.column_stack(
            [
                np.bincount(assignments, weights * coords, len(centers))
                for coords in points.T
            ]
        )
        centers = np.divide(
            weighted_sums,
            cluster_weights,
            out=centers.copy(),
            where=cluster_weights > 0,
        )
    return cost, centers
