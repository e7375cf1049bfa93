"""K-means segmentation: scale features, fit clusters, and assign cluster labels to any table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, get

from siftframe.functions import sql
from siftframe.functions.literals import nested_literal, create_literal_df
from siftframe.operators.kmeans import KMeansResult, Points, fit_kmeans, refine_centers
from siftframe.operators.nearest import with_nearest_center
from siftframe.operators.scaling import Scaling

CENTERS_SCHEMA = "cluster INT, n BIGINT, inertia DOUBLE, center_scaled ARRAY<DOUBLE>, center ARRAY<DOUBLE>, n_iterations INT"


@dataclass(frozen=True)
class Segmentation:
    """A fitted feature scaling and the cluster centres in scaled units."""

    scaling: Scaling
    clusters: KMeansResult

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        k: int,
        standardize: bool = True,
        seed: int = 0,
    ) -> "Segmentation":
        """Fit k-means on the rows with no missing features. Duplicate points are counted individually."""
        return cls.fit_each(df, features, [k], standardize, seed)[k]

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        features: Sequence[str],
        k_values: Sequence[int],
        standardize: bool = True,
        seed: int = 0,
    ) -> dict[int, "Segmentation"]:
        """Fit one segmentation per k, sharing passes over the data between the fits."""
        points = Points.of(df, features, standardize)
        return {
            k: cls(points.scaling, clusters)
            for k, clusters in fit_kmeans(points, k_values, seed).items()
        }

    @classmethod
    def refine(
        cls, df: DataFrame, features: Sequence[str], centers: Sequence[Sequence[float]]
    ) -> "Segmentation":
        """Warm-start from known centres on unscaled features, so that clusters keep their IDs and meanings."""
        points = Points.of(df, features, standardize=False)
        return cls(
            points.scaling, refine_centers(points, np.array(centers, dtype=float))
        )

    @classmethod
    def from_tables(cls, scaling: DataFrame, centers: DataFrame) -> "Segmentation":
        """Load a model from the output of :meth:`to_tables`."""
        fitted_scaling = Scaling.from_table(scaling)
        rows = sorted(centers.collect(), key=lambda row: row.cluster)
        clusters = KMeansResult(
            np.array([row.center_scaled for row in rows]).reshape(
                len(rows), len(fitted_scaling.columns)
            ),
            np.array([row.n for row in rows], dtype=int),
            np.array([row.inertia for row in rows]),
            max((row.n_iterations for row in rows), default=0),
        )
        return cls(fitted_scaling, clusters)

    @property
    def features(self) -> list[str]:
        return list(self.scaling.columns)

    @property
    def k(self) -> int:
        """The number of clusters, which is lower than requested if there were too few distinct points."""
        return len(self.clusters.centers)

    @property
    def centers(self) -> np.ndarray:
        """The centres in the original units of the features."""
        column_scales = self.scaling.columns.values()
        return self.clusters.centers * [params.scale for params in column_scales] + [
            params.offset or 0.0 for params in column_scales
        ]

    def to_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Serialize the model to two small tables, ``scaling`` and ``centers``."""
        return {
            "scaling": self.scaling.to_table(spark),
            "centers": self.centers_table(spark),
        }

    def centers_table(self, spark: SparkSession) -> DataFrame:
        """Return each cluster's training row count n, inertia, and centre in scaled and original units."""
        rows = [
            {
                "cluster": i,
                "n": int(self.clusters.sizes[i]),
                "inertia": float(self.clusters.inertias[i]),
                "center_scaled": self.clusters.centers[i].tolist(),
                "center": center.tolist(),
                "n_iterations": self.clusters.n_iterations,
            }
            for i, center in enumerate(self.centers)
        ]
        return create_literal_df(spark, rows, CENTERS_SCHEMA)

    def transform(
        self,
        df: DataFrame,
        cluster_column: str = "cluster",
        distance_column: str = "distance_sq",
    ) -> DataFrame:
        """Add each row's nearest cluster and its squared scaled distance; both are null if a feature is missing.

        This is a plain projection, so it works on both batch and streaming DataFrames.
        """
        scaled_names = {
            feature: f"_scaled{i}" for i, feature in enumerate(self.features)
        }
        scaled_columns = list(scaled_names.values())
        centers = self.clusters.centers
        return with_nearest_center(
            self.scaling.transform(df, scaled_names),
            scaled_columns,
            centers,
            cluster_column,
            distance_column,
        ).drop(*scaled_columns)

    def center_of(self, cluster_column: str = "cluster") -> Column:
        """Look up the centre, in original units, for the cluster ID in ``cluster_column``."""
        return get(
            nested_literal(self.centers.tolist(), "ARRAY<ARRAY<DOUBLE>>"),
            expr(sql.name(cluster_column)),
        )


def elbow_curve(spark: SparkSession, models: Mapping[int, Segmentation]) -> DataFrame:
    """Return k, n, inertia and the scaled centres of each model, skipping models with fewer than k clusters."""
    rows = [
        {
            "k": k,
            "n": int(model.clusters.sizes.sum()),
            "inertia": model.clusters.inertia,
            "centers": model.clusters.centers.tolist(),
        }
        for k, model in models.items()
        if model.k == k
    ]
    return create_literal_df(
        spark, rows, "k INT, n BIGINT, inertia DOUBLE, centers ARRAY<ARRAY<DOUBLE>>"
    )


def find_elbow(inertias: Mapping[int, float]) -> int:
    """Return the k whose inertia is furthest below the line between the curve's endpoints (Satopää et al., 2011)."""
    min_k, max_k = min(inertias), max(inertias)
    slope = (inertias[max_k] - inertias[min_k]) / max(max_k - min_k, 1)
    return max(
        sorted(inertias),
        key=lambda k: inertias[min_k] + slope * (k - min_k) - inertias[k],
    )
