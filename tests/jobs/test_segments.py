"""Tests for clustering jobs: rows get the nearest center, centers match cluster means, and inertia is near-optimal."""

import numpy as np
import pandas as pd
import pytest

from siftframe.plans import segments
from siftframe.plans.homes import CLEAN_PROPERTIES_SQL
from siftframe.streaming.segments import stream_assign_segments
from tests.brute_force import best_kmeans_inertia, run_lloyd, squared_distances
from tests.comparing import assert_same_rows
from tests.jobs.test_preparation import assert_holdout_sizes

SHOPPER_FEATURES = ["age", "annual_income"]
WIDTH_FEATURES = ["sepal_width", "petal_width"]


class FeatureSpace:
    """Feature matrix of the rows with no null features, optionally standardized to match the fitted model."""

    def __init__(
        self, rows: pd.DataFrame, features: list[str], standardize: bool = True
    ):
        self.rows = rows.dropna(subset=features)
        values = self.rows[features]
        self.mean = values.mean().to_numpy() if standardize else 0
        self.deviation = (
            values.std(ddof=0).replace(0, 1).to_numpy() if standardize else 1
        )
        self.points = self.scale(values)

    def scale(self, values) -> np.ndarray:
        return (np.array(values, dtype=float) - self.mean) / self.deviation

    def nearest(self, centers) -> tuple[np.ndarray, np.ndarray]:
        distances = squared_distances(self.points, self.scale(centers))
        return distances.argmin(axis=1), distances.min(axis=1)

    def assert_good_fit(self, centers, inertia_tolerance: float = 0.05) -> None:
        clusters, distances = self.nearest(centers)
        for i, center in enumerate(self.scale(centers)):
            assert (
                np.linalg.norm(self.points[clusters == i].mean(axis=0) - center) <= 0.02
            )
        assert distances.sum() <= (1 + inertia_tolerance) * best_kmeans_inertia(
            self.points, len(centers)
        )


def extract_centers(rows: pd.DataFrame) -> np.ndarray:
    """Return the cluster centers ordered by label, asserting that each label has exactly one center."""
    centers = (
        rows.dropna(subset="cluster")
        .filter(regex="^(cluster|center_.*)$")
        .drop_duplicates()
        .sort_values("cluster")
    )
    assert centers.cluster.is_unique
    return centers.drop(columns="cluster").to_numpy()


@pytest.mark.parametrize(
    ("job", "table", "features"),
    [
        (segments.segment_shoppers, "shoppers", SHOPPER_FEATURES),
        (segments.choose_cluster_count, "shoppers", SHOPPER_FEATURES),
        (stream_assign_segments, "shoppers", SHOPPER_FEATURES),
        (segments.segment_measurements, "measurements", WIDTH_FEATURES),
    ],
)
def test_rows_are_assigned_to_nearest_center(job, table, features, case):
    source = case.query(f"FROM {table} ORDER BY 1")
    key = source.columns[0]
    rows = case.run(job).sort_values(key, ignore_index=True)
    assert list(rows[key]) == list(source[key])
    if source.empty:
        return
    space = FeatureSpace(source, features)
    centers = extract_centers(rows)
    assert len(centers) == (rows.chosen_k[0] if "chosen_k" in rows else 3)
    space.assert_good_fit(centers)
    clusters, distances = space.nearest(centers)
    labeled = rows.loc[space.rows.index]
    assert list(labeled.cluster) == [f"cluster_{i}" for i in clusters]
    np.testing.assert_allclose(labeled.distance_sq, distances, atol=1e-9)
    assert (
        rows.drop(space.rows.index)
        .filter(regex="cluster$|center|scaled|distance")
        .isna()
        .all()
        .all()
    )
    if job is not stream_assign_segments:
        np.testing.assert_allclose(
            labeled.filter(like="_scaled"), space.points, atol=1e-9
        )


def test_segment_shoppers_saves_model_and_scatter_counts(case):
    job = segments.segment_shoppers
    rows = case.run(job)
    centers = case.saved(job, "shopper_segments", "centers")
    assert centers.inertia.sum() == pytest.approx(rows.distance_sq.sum())
    assert (
        list(case.saved(job, "shopper_segments", "scaling").column_name)
        == SHOPPER_FEATURES
    )
    counts = (
        case.saved(job, "shopper_segments", "scatter_counts").groupby("cluster").n.sum()
    )
    assert_same_rows(counts.items(), centers[["cluster", "n"]])


def test_score_holdout_segments_fits_on_training_rows_only(case):
    rows = case.run(segments.score_holdout_segments)
    passthrough_columns = ["customer_id", *SHOPPER_FEATURES]
    assert_same_rows(
        rows[passthrough_columns],
        case.query("FROM shoppers")[passthrough_columns].dropna(),
    )
    assert_holdout_sizes(rows.split)
    if len(rows):
        train = FeatureSpace(rows[rows.split == "train"], SHOPPER_FEATURES)
        centers = extract_centers(rows)
        train.assert_good_fit(centers)
        distances = squared_distances(
            train.scale(rows[SHOPPER_FEATURES]), train.scale(centers)
        )
        assert list(rows.cluster) == list(distances.argmin(axis=1))
        np.testing.assert_allclose(rows.distance_sq, distances.min(axis=1), atol=1e-9)


def test_segment_profiles_match_per_cluster_statistics(case):
    labeled = case.query("FROM shoppers").merge(
        case.run(segments.segment_shoppers), on="customer_id"
    )
    expected = [
        (int(label.removeprefix("cluster_")), measure, *members[measure].describe())
        for label, members in labeled.groupby("cluster")
        for measure in [*SHOPPER_FEATURES, "spending_score"]
    ]
    assert_same_rows(case.run(segments.segment_profiles), expected)


def test_cluster_centers(case):
    features = ["sepal_length", "petal_length", "petal_width"]
    space = FeatureSpace(case.query("FROM measurements"), features)
    rows = case.run(segments.cluster_centers).sort_values("cluster")
    assert list(rows.cluster) == ([0, 1, 2] if len(space.rows) else [])
    if len(rows):
        space.assert_good_fit(list(rows.center_unscaled))
        clusters, distances = space.nearest(list(rows.center_unscaled))
    for row in rows.itertuples():
        in_cluster = clusters == row.cluster
        assert (row.n, row.n_total) == (in_cluster.sum(), len(in_cluster))
        assert row.inertia == pytest.approx(distances[in_cluster].sum())
        np.testing.assert_allclose(
            row.member_mean, space.rows[features][in_cluster].mean()
        )
        np.testing.assert_allclose(
            row.center_scaled, space.scale(row.center_unscaled), atol=1e-9
        )


@pytest.mark.parametrize(
    ("job", "table", "features", "standardize"),
    [
        (segments.elbow_scaled, "shoppers", SHOPPER_FEATURES, True),
        (segments.elbow_raw, "measurements", ["petal_width", "sepal_width"], False),
    ],
)
def test_elbow_curves(job, table, features, standardize, case):
    points = FeatureSpace(case.query(f"FROM {table}"), features, standardize).points
    rows = case.run(job)
    assert sorted(rows.k) == [
        k for k in range(2, 12) if k <= len(np.unique(points, axis=0))
    ]
    for row in rows.itertuples():
        centers = np.stack(row.centers)
        assert (row.n, len(np.unique(centers, axis=0))) == (len(points), row.k)
        assert row.inertia == pytest.approx(
            squared_distances(points, centers).min(axis=1).sum()
        )
        assert row.inertia <= 1.05 * best_kmeans_inertia(points, row.k)


@pytest.mark.parametrize(
    ("job", "table", "features", "standardize"),
    [
        (segments.compare_cluster_counts, "shoppers", SHOPPER_FEATURES, True),
        (segments.compare_flower_cluster_counts, "measurements", WIDTH_FEATURES, False),
    ],
)
def test_cluster_assignments_for_each_k(job, table, features, standardize, case):
    source = case.query(f"FROM {table} ORDER BY 1")
    space = FeatureSpace(source, features, standardize)
    rows = case.run(job).sort_values(source.columns[0], ignore_index=True)
    assert len(rows) == len(source)
    for k in range(2, 6) if len(rows) else []:
        clusters = rows[f"cluster_k{k}"]
        assert list(clusters.dropna().index) == list(space.rows.index)
        by_cluster = pd.DataFrame(space.points).groupby(clusters.dropna().to_numpy())
        assert list(by_cluster.groups) == list(range(k))
        assert (
            (space.points - by_cluster.transform("mean")) ** 2
        ).sum().sum() <= 1.05 * best_kmeans_inertia(space.points, k)


def test_clusters_vs_species(case):
    space = FeatureSpace(case.query("FROM measurements"), WIDTH_FEATURES)
    rows = case.run(segments.clusters_vs_species)
    expected = []
    if len(space.rows):
        centers = extract_centers(rows)
        space.assert_good_fit(centers)
        for species, clusters in pd.Series(space.nearest(centers)[0]).groupby(
            space.rows.species.to_numpy()
        ):
            for i, center in enumerate(centers):
                expected.append(
                    (
                        species,
                        i,
                        (clusters == i).sum(),
                        len(clusters),
                        (clusters == i).mean(),
                        *center,
                    )
                )
    assert_same_rows(rows, expected)


def test_scaled_vs_unscaled_clusters(case):
    shoppers = case.query("FROM shoppers")
    rows = case.run(segments.scaled_vs_unscaled_clusters)
    assert len(rows) == (9 if len(shoppers) else 0)
    clusters = {}
    for name in ("raw", "scaled") if len(rows) else ():
        space = FeatureSpace(shoppers, SHOPPER_FEATURES, standardize=name == "scaled")
        centers = list(rows.groupby(f"{name}_cluster")[f"{name}_center"].first())
        clusters[name], distances = space.nearest(centers)
        assert distances.sum() <= 1.05 * best_kmeans_inertia(space.points, 3)
    for row in rows.itertuples():
        in_both_clusters = (clusters["raw"] == row.raw_cluster) & (
            clusters["scaled"] == row.scaled_cluster
        )
        assert (row.n, row.n_total) == (in_both_clusters.sum(), len(in_both_clusters))


def test_refine_given_centers(case):
    flowers = case.query("FROM measurements").dropna(subset=WIDTH_FEATURES)
    species_counts = flowers.species.value_counts()
    top_species = sorted(
        species_counts.index, key=lambda name: (-species_counts[name], name)
    )[:3]
    points = flowers[WIDTH_FEATURES].to_numpy()
    expected = []
    if top_species:
        centers, clusters, n_iterations = run_lloyd(
            points,
            flowers.groupby("species")[WIDTH_FEATURES]
            .mean()
            .loc[top_species]
            .to_numpy(),
        )
        for i, name in enumerate(top_species):
            members = points[clusters == i]
            expected.append(
                (
                    i,
                    name,
                    len(members),
                    *centers[i],
                    ((members - centers[i]) ** 2).sum(),
                    n_iterations,
                )
            )
    assert_same_rows(case.run(segments.refine_given_centers), expected)


def test_property_segment_errors(case):
    space = FeatureSpace(
        case.query(CLEAN_PROPERTIES_SQL), ["latitude", "longitude", "yearbuilt"]
    )
    rows = case.run(segments.property_segment_errors).sort_values("cluster")
    expected = []
    if len(space.rows):
        space.assert_good_fit(list(rows.center))
        clusters, distances = space.nearest(list(rows.center))
        errors = space.rows.logerror
        for i in range(3):
            in_cluster = clusters == i
            means = (errors[in_cluster].mean(), errors.mean())
            expected.append(
                (i, in_cluster.sum(), len(errors), distances[in_cluster].sum(), *means)
            )
    assert_same_rows(rows.drop(columns="center"), expected)


def test_cluster_count_panels(case):
    panels = case.run(segments.cluster_count_panels)
    points = (
        case.query("SELECT age::DOUBLE, annual_income::DOUBLE FROM shoppers")
        .dropna()
        .to_numpy()
    )
    assert sorted(set(panels.k)) == ([2, 3, 4, 5] if len(points) else [])
    for k, panel in panels.groupby("k"):
        mins, ranges, stddevs = (
            points.min(axis=0),
            np.ptp(points, axis=0),
            points.std(axis=0),
        )
        centers = (
            panel.groupby("cluster")[["center_age", "center_income"]].first().to_numpy()
        )
        distances = squared_distances(points / stddevs, centers / stddevs)
        assert len(centers) == k and distances.min(
            axis=1
        ).sum() <= 1.1 * best_kmeans_inertia(points / stddevs, k)

        bins = np.minimum(np.floor((points - mins) * 50 / ranges), 49).astype(int)
        cells, counts = np.unique(
            np.column_stack([distances.argmin(axis=1), bins]),
            axis=0,
            return_counts=True,
        )
        expected = [
            (
                k,
                *cell,
                *(mins + (cell[1:] + 0.5) * ranges / 50),
                n,
                len(points),
                *centers[cell[0]],
            )
            for cell, n in zip(cells, counts)
        ]
        assert_same_rows(panel, expected)


def test_cluster_count_panels_with_few_points_and_constant_feature(spark, tmp_path):
    columns = [
        "id AS customer_id",
        "'' AS gender",
        "30 AS age",
        "id % 2 * 10 AS annual_income",
        "1 AS spending_score",
    ]
    spark.range(5).selectExpr(*columns).write.parquet(
        str(tmp_path / "shoppers.parquet")
    )
    panels = segments.cluster_count_panels(spark, tmp_path).drop("cluster")
    assert_same_rows(
        panels,
        [
            (2, 25, 0, 30.0, 0.1, 3, 5, 30.0, 0.0),
            (2, 25, 49, 30.0, 9.9, 2, 5, 30.0, 10.0),
        ],
    )
