import numpy as np
import pytest

from siftframe.operators import kmeans, nearest
from siftframe.operators.kmeans import Points, refine_centers
from siftframe.operators.segmentation import Segmentation, find_elbow, elbow_curve
from tests import brute_force
from tests.comparing import assert_same_rows, make_df


def points_to_df(spark, points: np.ndarray):
    return make_df(spark, **{f"f{i}": values for i, values in enumerate(points.T)})


def test_recovers_high_dimensional_clusters_and_elbow_selects_true_k(spark):
    rng = np.random.default_rng(0)
    true_centers = 6 * np.eye(8)[:4]
    df = points_to_df(
        spark, np.repeat(true_centers, 3000, axis=0) + rng.normal(size=(12_000, 8))
    )
    models = Segmentation.fit_each(df, df.columns, range(1, 7), standardize=False)
    assert find_elbow({k: model.clusters.inertia for k, model in models.items()}) == 4
    assert (
        brute_force.squared_distances(true_centers, models[4].centers).min(axis=1).max()
        < 0.02
    )


def test_extreme_outlier_gets_own_cluster_without_merging_other_clusters(spark):
    values = np.concatenate([np.linspace(0, 1, 3000), np.linspace(9, 10, 3000), [1e9]])
    model = Segmentation.fit(points_to_df(spark, values[:, None]), ["f0"], 3)
    assert list(model.clusters.sizes) == [3000, 3000, 1]


def test_duplicate_points_are_weighted_by_count(spark):
    model = Segmentation.fit(
        make_df(spark, x=[0] * 99 + [1, 50], same=[0.1] * 101), ["x", "same"], 2
    )
    np.testing.assert_allclose(model.centers, [[0.01, 0.1], [50, 0.1]])


@pytest.mark.parametrize("values", [[None], [4.0, 4.0], [4.0, 4.0, 5.0, None]])
def test_fewer_distinct_points_than_clusters(spark, values):
    df = make_df(spark, x=values)
    models = Segmentation.fit_each(df, ["x"], [1, 2, 3])
    n_distinct = len(set(values) - {None})
    assert [row.k for row in elbow_curve(spark, models).collect()] == list(
        range(1, n_distinct + 1)
    )
    expected = [(x, None, None) if x is None else (x, int(x - 4), 0.0) for x in values]
    assert_same_rows(
        models[3].transform(df).select("x", "cluster", "distance_sq"), expected
    )


def test_fit_reinitializes_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "starting_centers", lambda *_: np.array([[0.0], [100.0], [200.0]])
    )
    model = Segmentation.fit(
        make_df(spark, x=[0, 1, 10, 11, 20, 21]), ["x"], 3, standardize=False
    )
    assert sorted(model.centers.ravel()) == [0.5, 10.5, 20.5]


def test_refine_breaks_ties_by_lowest_index_and_keeps_empty_cluster_center(spark):
    model = Segmentation.refine(make_df(spark, x=[0, 1, 2]), ["x"], [[2], [0], [50]])
    assert model.centers.ravel().tolist() == [1.5, 0, 50]
    assert (list(model.clusters.sizes), model.clusters.n_iterations) == ([2, 1, 0], 2)


@pytest.mark.parametrize("max_iterations", [2, 300])
def test_refine_centers_matches_lloyds_algorithm(spark, max_iterations):
    points = np.random.default_rng(3).normal(size=(80, 2))
    clusters = refine_centers(
        Points.of(points_to_df(spark, points), ["f0", "f1"], False),
        points[:3],
        max_iterations,
    )
    centers, assignments, n_iterations = brute_force.run_lloyd(
        points, points[:3], max_iterations
    )
    np.testing.assert_allclose(clusters.centers, centers)
    assert clusters.n_iterations == n_iterations
    assert clusters.inertia == pytest.approx(
        ((points - centers[assignments]) ** 2).sum()
    )


@pytest.mark.parametrize("max_sql_terms", [0, 99], ids=["numpy", "sql"])
def test_numpy_and_sql_nearest_center_agree_on_ties_and_nulls(
    spark, monkeypatch, max_sql_terms
):
    monkeypatch.setattr(nearest, "MAX_SQL_TERMS", max_sql_terms)
    df = make_df(spark, x=[1.0, -1.0, None], y=[0.0, 3.0, 1.0])
    centers_by_k = {2: np.array([[2.0, 0], [0, 0]]), 1: np.array([[1.0, 1]])}
    assigned_df = nearest.with_nearest_center(
        df, ["x", "y"], centers_by_k[2], "cluster", "distance"
    )
    assert_same_rows(assigned_df.drop("x", "y"), [(0, 1.0), (1, 10.0), (None, None)])
    per_fit_df = nearest.with_nearest_center_per_fit(
        df.dropna(), ["x", "y"], centers_by_k, "fit", "cluster", "distance"
    )
    assert_same_rows(
        per_fit_df.drop("x", "y"), [(2, 0, 1.0), (2, 1, 10.0), (1, 0, 1.0), (1, 0, 8.0)]
    )


def test_reloaded_model_matches_fitted_model_predictions(spark):
    df = points_to_df(spark, np.random.default_rng(4).normal(size=(200, 2)))
    model = Segmentation.fit(df, ["f1", "f0"], 3)
    assert_same_rows(
        Segmentation.from_tables(**model.to_tables(spark)).transform(df),
        model.transform(df),
    )
