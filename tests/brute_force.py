"""Brute-force reference implementations of the statistics, written from their definitions."""

import math

import numpy as np
import pandas as pd


def flush_to_zero(probability: float) -> float:
    return probability if probability >= 1e-300 else 0.0


def normal_tail(z: float) -> float:
    return flush_to_zero(math.erfc(z / math.sqrt(2)) / 2)


def chi_square_tail(statistic: float, dof: int) -> float:
    """Compute the chi-square upper-tail probability using the recurrence for integer degrees of freedom."""
    if dof == 0 or statistic == 0:
        return 1.0
    half_stat = statistic / 2
    base_term = math.erfc(math.sqrt(half_stat)) if dof % 2 else 0.0
    exponents = [k / 2 for k in range(dof % 2, dof, 2)]
    return flush_to_zero(
        base_term
        + sum(
            math.exp(a * math.log(half_stat) - half_stat - math.lgamma(a + 1))
            for a in exponents
        )
    )


def student_t_two_sided_p_value(t: float, dof: float) -> float:
    """Compute the p-value by integrating the density, which becomes a power of cosine under a tangent substitution."""
    nodes, weights = np.polynomial.legendre.leggauss(24)

    def integrate_from(start: float) -> float:
        edges = np.linspace(start, min(start + 12 / math.sqrt(dof), math.pi / 2), 200)
        half_width = (edges[1] - edges[0]) / 2
        angles = edges[:-1, None] + half_width * (nodes + 1)
        return float(
            (np.exp(-(dof - 1) / 2 * np.log1p(np.tan(angles) ** 2)) * weights).sum()
            * half_width
        )

    return flush_to_zero(
        integrate_from(math.atan(abs(t) / math.sqrt(dof))) / integrate_from(0)
    )


def chi_square(x: pd.Series, y: pd.Series) -> tuple[int, float, int, float]:
    """Return n, chi2, dof and the p-value of a chi-square test of independence."""
    observed = pd.crosstab(x, y).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
    deviations = np.maximum(np.abs(observed - expected) - (0.5 if dof == 1 else 0), 0)
    statistic = float((deviations**2 / expected).sum()) if dof else 0.0
    return int(observed.sum()), statistic, dof, chi_square_tail(statistic, dof)


def mann_whitney(
    x, y, alternative: str = "two-sided"
) -> tuple[float | None, float | None]:
    """Return the Mann-Whitney U statistic, computed by comparing every pair, and its p-value."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    n_pairs, n = len(x) * len(y), len(x) + len(y)
    if n_pairs == 0:
        return None, None
    u = float(sum((value > y).sum() + (value == y).sum() / 2 for value in x))
    tie_counts = np.unique(np.concatenate([x, y]), return_counts=True)[1].astype(float)
    if len(tie_counts) == 1:
        return u, None
    sigma = math.sqrt(
        n_pairs / 12 * (n + 1 - (tie_counts**3 - tie_counts).sum() / (n * (n - 1)))
    )
    test_statistic = {
        "greater": u,
        "less": n_pairs - u,
        "two-sided": max(u, n_pairs - u),
    }[alternative]
    tail_probability = normal_tail((test_statistic - n_pairs / 2 - 0.5) / sigma)
    return u, (
        min(2 * tail_probability, 1.0)
        if alternative == "two-sided"
        else tail_probability
    )


def spearman(x: pd.Series, y: pd.Series) -> tuple[int, float | None, float | None]:
    """Return n, Spearman's rho and its p-value, ignoring pairs with a missing value."""
    is_complete = x.notna() & y.notna()
    x = x[is_complete]
    y = y[is_complete]
    n = int(is_complete.sum())
    if n < 3 or x.nunique() == 1 or y.nunique() == 1:
        return n, None, None
    rho = float(np.corrcoef(x.rank(), y.rank())[0, 1])
    if math.isclose(abs(rho), 1):
        return n, rho, 0.0
    return (
        n,
        rho,
        student_t_two_sided_p_value(rho * math.sqrt((n - 2) / (1 - rho**2)), n - 2),
    )


def gaussian_kde_curve(values: np.ndarray) -> list[tuple[float, float]]:
    """Evaluate a Gaussian kernel density estimate on a 100-point grid and return (x, density) pairs."""
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 2 * bandwidth, values.max() + 2 * bandwidth, 100)
    return [
        (
            x,
            np.exp(-(((x - values) / bandwidth) ** 2) / 2).mean()
            / (bandwidth * math.sqrt(2 * math.pi)),
        )
        for x in grid
    ]


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)


def best_kmeans_inertia(points: np.ndarray, k: int, n_starts: int = 12) -> float:
    """Return the lowest inertia over ``n_starts`` runs of Lloyd's algorithm on all points."""
    rng = np.random.default_rng(k)
    points, weights = np.unique(points, axis=0, return_counts=True)
    if len(points) <= k:
        return 0.0
    best_inertia = math.inf
    for _ in range(n_starts):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k:
            costs = weights * squared_distances(points, centers).min(axis=1)
            centers = np.vstack(
                [centers, points[rng.choice(len(points), p=costs / costs.sum())]]
            )
        for _ in range(25):
            labels = squared_distances(points, centers).argmin(axis=1)
            centers = np.array(
                [
                    np.average(points[labels == i], 0, weights[labels == i])
                    for i in np.unique(labels)
                ]
            )
        best_inertia = min(
            best_inertia,
            float(weights @ squared_distances(points, centers).min(axis=1)),
        )
    return best_inertia


def run_lloyd(
    points: np.ndarray, centers: np.ndarray, max_iterations: int = 300
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centers, cluster labels and number of iterations."""
    centers = centers.astype(float)
    previous_labels = None
    for iteration in range(1, max_iterations + 1):
        labels = squared_distances(points, centers).argmin(axis=1)
        for i in np.unique(labels):
            centers[i] = points[labels == i].mean(axis=0)
        if np.array_equal(labels, previous_labels):
            break
        previous_labels = labels
    return centers, labels, iteration
