"""K-means segmentation of shoppers, flowers and homes, and comparisons between the models."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from siftframe.functions import sql
from siftframe.functions.literals import nested_literal
from siftframe.functions.scalars import prefix_label
from siftframe.operators.binning import scatter_counts
from siftframe.operators.filters import drop_incomplete_rows
from siftframe.operators.ordering import sort_rows
from siftframe.operators.quantiles import describe
from siftframe.operators.reshaping import (
    aggregate,
    with_expressions,
    rename_columns,
    stack,
)
from siftframe.operators.segmentation import Segmentation, find_elbow, elbow_curve
from siftframe.operators.splitting import split_tables, with_split
from siftframe.plans.homes import load_homes
from siftframe.plans.inputs import MEASUREMENTS, SHOPPER_MEASURES, SHOPPERS
from siftframe.runtime.concurrency import run_concurrently
from siftframe.runtime.workspace import resolve_output_path, materialize_with_metrics
from siftframe.sources import schemas
from siftframe.sources.catalog import load_table, read_dataset
from siftframe.sources.versions import publish, read_published

N_SEGMENTS = 3
ELBOW_KS = range(2, 12)
COMPARED_KS = range(2, 6)

# Map each feature column to the alias used to name its scaled and cluster center columns.
SHOPPER_FEATURES = {"age": "age", "annual_income": "income"}
FLOWER_WIDTHS = {"sepal_width": "sepal_width", "petal_width": "petal_width"}


def load_segmentation(spark: SparkSession, folder: str) -> Segmentation:
    """Load the latest model published to ``folder``."""
    return Segmentation.from_tables(
        **read_published(spark, folder, ["scaling", "centers"])
    )


def with_segments(
    df: DataFrame,
    model: Segmentation,
    features: Mapping[str, str],
    as_text: bool = True,
) -> DataFrame:
    """Add each row's ``cluster``, the cluster center as ``center_<alias>`` columns, and ``distance_sq``."""
    center = model.center_of("cluster")
    center_cols = [
        center[i].alias(f"center_{alias}") for i, alias in enumerate(features.values())
    ]
    cluster_col = (
        prefix_label("cluster_", col("cluster")).alias("cluster")
        if as_text
        else "cluster"
    )
    return model.transform(df).select(
        *sql.names(df.columns), cluster_col, *center_cols, "distance_sq"
    )


def _publish_and_assign_segments(
    df: DataFrame,
    model: Segmentation,
    features: Mapping[str, str],
    folder: str,
    **extra_tables: DataFrame,
) -> DataFrame:
    """Publish the model and its scatter counts, and return the rows with scaled features and cluster labels."""
    spark = df.sparkSession
    x, y = features
    scatter_df = scatter_counts(model.transform(df), [x], y, ["cluster"])
    publish(
        spark,
        folder,
        {**model.to_tables(spark), "scatter_counts": scatter_df, **extra_tables},
    )
    is_complete = sql.all_not_missing(df, list(features))
    masked_df = with_expressions(
        df,
        {
            feature: f"IF({is_complete}, {sql.name(feature)}, NULL)"
            for feature in features
        },
    )
    scaled_df = model.scaling.transform(
        masked_df, {feature: f"{alias}_scaled" for feature, alias in features.items()}
    )
    return with_segments(scaled_df, model, features).drop(*features)


def _load_shopper_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, SHOPPERS).select(
        "customer_id", *SHOPPER_FEATURES
    )


def segment_shoppers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = N_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Cluster shoppers into ``k`` segments by age and income, and label each with its segment and cluster center.

    Publishes the model as the ``scaling`` and ``centers`` tables, along with per-cluster ``scatter_counts``.
    """
    shoppers = _load_shopper_features(spark, data_dir)
    model = Segmentation.fit(shoppers, list(SHOPPER_FEATURES), k, seed=seed)
    return _publish_and_assign_segments(
        shoppers,
        model,
        SHOPPER_FEATURES,
        resolve_output_path(spark, output_dir, "shopper_segments"),
    )


def segment_measurements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = N_SEGMENTS,
    seed: int = 0,
) -> DataFrame:
    """Cluster flowers into ``k`` groups by sepal and petal width, and label every row.

    Columns are renamed by position because their names vary between public copies of the dataset. Publishes the model
    as the ``scaling`` and ``centers`` tables, along with per-cluster ``scatter_counts``.
    """
    renamed_df = rename_columns(
        read_dataset(spark, data_dir, MEASUREMENTS), schemas.MEASUREMENTS.names
    )
    flowers = renamed_df.select("row_id", "species", *FLOWER_WIDTHS)
    model = Segmentation.fit(flowers, list(FLOWER_WIDTHS), k, seed=seed)
    return _publish_and_assign_segments(
        flowers,
        model,
        FLOWER_WIDTHS,
        resolve_output_path(spark, output_dir, "flower_segments"),
    )


def choose_cluster_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the number of shopper segments with the elbow method, and label every shopper using that model.

    The curve starts at k = 1 so that k = 2 can be selected. Publishes ``elbow_curve`` along with the selected model.
    """
    shoppers = _load_shopper_features(spark, data_dir)
    models = Segmentation.fit_each(shoppers, list(SHOPPER_FEATURES), [1, *ELBOW_KS])
    k = find_elbow({k: model.clusters.inertia for k, model in models.items()})
    curve_df = with_expressions(elbow_curve(spark, models), {"is_chosen": f"k = {k}"})
    folder = resolve_output_path(spark, output_dir, "chosen_segments")
    labeled_df = _publish_and_assign_segments(
        shoppers, models[k], SHOPPER_FEATURES, folder, elbow_curve=curve_df
    )
    return with_expressions(labeled_df, {"chosen_k": str(k)})


def score_holdout_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = N_SEGMENTS,
    seed: int = 13,
) -> DataFrame:
    """Fit and publish shopper segments on the training split only, then score all three splits with the saved model."""
    shoppers = with_split(
        drop_incomplete_rows(_load_shopper_features(spark, data_dir)),
        ["customer_id"],
        seed=seed,
    )
    model = Segmentation.fit(split_tables(shoppers).train, list(SHOPPER_FEATURES), k)
    folder = resolve_output_path(spark, output_dir, "holdout_segments")
    publish(spark, folder, model.to_tables(spark))
    return with_segments(
        shoppers, load_segmentation(spark, folder), SHOPPER_FEATURES, as_text=False
    )


def segment_profiles(
    spark: SparkSession, data_dir: str, *, k: int = N_SEGMENTS
) -> DataFrame:
    """Compute summary statistics of age, income and spending for each shopper segment."""
    shoppers = load_table(spark, data_dir, SHOPPERS)
    model = Segmentation.fit(shoppers, list(SHOPPER_FEATURES), k)
    return describe(model.transform(shoppers), SHOPPER_MEASURES, ["cluster"])


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flowers on three features, and return each unscaled center with its members' mean for comparison."""
    features = ["sepal_length", "petal_length", "petal_width"]
    flowers = drop_incomplete_rows(load_table(spark, data_dir, MEASUREMENTS), features)
    model = Segmentation.fit(flowers, features, N_SEGMENTS)
    member_mean_expr = f"array({', '.join(f'avg({feature})' for feature in features)})"
    member_means_df = aggregate(
        model.transform(flowers), ["cluster"], {"member_mean": member_mean_expr}
    )
    return (
        _get_cluster_centers(spark, model)
        .join(member_means_df, "cluster")
        .selectExpr(
            "cluster",
            "n",
            "n_total",
            "center_scaled",
            "center AS center_unscaled",
            "member_mean",
            "inertia",
        )
    )


def _get_cluster_centers(spark: SparkSession, model: Segmentation) -> DataFrame:
    """Return the centers with ``n_total``, or no rows if there were too few distinct points for ``N_SEGMENTS``."""
    centers_df = model.centers_table(spark).filter(lit(model.k == N_SEGMENTS))
    return with_expressions(centers_df, {"n_total": f"{model.clusters.sizes.sum()}L"})


def elbow_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shopper elbow curve: inertia on standardized age and income for k from 2 to 11."""
    shoppers = load_table(spark, data_dir, SHOPPERS)
    return elbow_curve(
        spark, Segmentation.fit_each(shoppers, list(SHOPPER_FEATURES), ELBOW_KS)
    )


def elbow_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flower elbow curve: inertia on unscaled petal and sepal width for k from 2 to 11."""
    flowers = load_table(spark, data_dir, MEASUREMENTS)
    models = Segmentation.fit_each(
        flowers, ["petal_width", "sepal_width"], ELBOW_KS, standardize=False
    )
    return elbow_curve(spark, models)


def _assign_clusters_for_each_k(
    df: DataFrame, models: Mapping[int, Segmentation]
) -> DataFrame:
    for k, model in models.items():
        df = model.transform(df, f"cluster_k{k}").drop("distance_sq")
    return df


def compare_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every shopper to a segment for k = 2, 3, 4 and 5, to compare the segmentations."""
    shoppers = _load_shopper_features(spark, data_dir)
    return _assign_clusters_for_each_k(
        shoppers, Segmentation.fit_each(shoppers, list(SHOPPER_FEATURES), COMPARED_KS)
    )


def cluster_count_panels(
    spark: SparkSession, data_dir: str, *, bins: int = 50, seed: int = 0
) -> DataFrame:
    """Count shoppers per segment in shared age and income bins, for scatter plot panels of k = 2, 3, 4 and 5.

    Each non-empty bin includes its midpoint and cluster center. Any k above the number of distinct points is omitted.
    """
    shoppers = drop_incomplete_rows(
        _load_shopper_features(spark, data_dir), list(SHOPPER_FEATURES)
    )
    models = Segmentation.fit_each(
        shoppers, list(SHOPPER_FEATURES), COMPARED_KS, seed=seed
    )
    cluster_exprs = {
        str(k): f"IF({model.k == k}, cluster_k{k}, NULL)" for k, model in models.items()
    }
    labeled_df = stack(
        _assign_clusters_for_each_k(shoppers, models),
        list(SHOPPER_FEATURES),
        cluster_exprs,
        "k",
        "cluster",
    )
    bin_counts_df = scatter_counts(
        labeled_df,
        ["age"],
        "annual_income",
        ["k", "cluster"],
        bins,
        pad_constants=False,
    )

    centers_by_k = nested_literal(
        {k: model.centers.tolist() for k, model in models.items()},
        "MAP<STRING, ARRAY<ARRAY<DOUBLE>>>",
    )
    return bin_counts_df.withColumn(
        "center", centers_by_k[col("k")][col("cluster")]
    ).selectExpr(
        "CAST(k AS INT) AS k",
        "cluster",
        "x_bin AS age_bin",
        "y_bin AS income_bin",
        "x_mid AS age_mid",
        "y_mid AS income_mid",
        "n",
        f"{models[COMPARED_KS[0]].clusters.sizes.sum()}L AS n_total",
        "center[0] AS center_age",
        "center[1] AS center_income",
    )


def compare_flower_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every flower to a cluster by its unscaled widths for k = 2, 3, 4 and 5."""
    flowers = load_table(spark, data_dir, MEASUREMENTS).select(
        "row_id", "species", *FLOWER_WIDTHS
    )
    models = Segmentation.fit_each(
        flowers, list(FLOWER_WIDTHS), COMPARED_KS, standardize=False
    )
    return _assign_clusters_for_each_k(flowers, models).drop(*FLOWER_WIDTHS)


def clusters_vs_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each species across clusters fitted without the species label."""
    flowers = drop_incomplete_rows(
        load_table(spark, data_dir, MEASUREMENTS), list(FLOWER_WIDTHS)
    )
    model = Segmentation.fit(flowers, list(FLOWER_WIDTHS), N_SEGMENTS)
    cluster_counts_expr = (
        f"array({', '.join(f'count_if(cluster = {i})' for i in range(N_SEGMENTS))})"
    )
    known_species_df = drop_incomplete_rows(model.transform(flowers), ["species"])
    return (
        aggregate(
            known_species_df,
            ["species"],
            {"counts": cluster_counts_expr, "n_species": "count(*)"},
        )
        .selectExpr("species", "posexplode(counts) AS (cluster, n)", "n_species")
        .selectExpr("*", "n / n_species AS share")
        .withColumns(
            {
                f"center_{name}": model.center_of()[i]
                for i, name in enumerate(FLOWER_WIDTHS)
            }
        )
    )


def scaled_vs_unscaled_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate shopper segments fitted on raw features and on z-scores, to show the effect of scaling."""
    shoppers = drop_incomplete_rows(_load_shopper_features(spark, data_dir))
    fit = partial(Segmentation.fit, shoppers, list(SHOPPER_FEATURES), N_SEGMENTS)
    models = run_concurrently(
        spark, {"raw": partial(fit, standardize=False), "scaled": fit}
    )
    labeled_df = models["scaled"].transform(
        models["raw"].transform(shoppers, "raw_cluster"), "scaled_cluster"
    )
    cells_sql = ", ".join(
        f"struct({raw} AS raw_cluster, {scaled} AS scaled_cluster,"
        f" count_if(raw_cluster = {raw} AND scaled_cluster = {scaled}) AS n, count(*) AS n_total)"
        for raw in range(N_SEGMENTS)
        for scaled in range(N_SEGMENTS)
    )
    return (
        labeled_df.selectExpr(f"array({cells_sql}) AS cells")
        .selectExpr("inline(cells)")
        .withColumns(
            {
                f"{name}_center": model.center_of(f"{name}_cluster")
                for name, model in models.items()
            }
        )
        .filter(lit(models["raw"].k == N_SEGMENTS))
    )


def refine_given_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means from the mean widths of the three most frequent species, tagging each cluster with its seed species."""
    features = list(FLOWER_WIDTHS)
    flowers = drop_incomplete_rows(load_table(spark, data_dir, MEASUREMENTS), features)
    agg_exprs = {
        "n": "count(*)",
        "mean": f"array({', '.join(f'avg({feature})' for feature in features)})",
    }
    species_stats_df = aggregate(
        drop_incomplete_rows(flowers, ["species"]), ["species"], agg_exprs
    )
    top_species = (
        sort_rows(species_stats_df, {"n": "desc", "species": "asc"})
        .limit(N_SEGMENTS)
        .collect()
    )

    model = Segmentation.refine(flowers, features, [row.mean for row in top_species])
    species_expr = sql.map_codes(
        "cluster", {cluster: row.species for cluster, row in enumerate(top_species)}
    )
    return model.centers_table(spark).selectExpr(
        "cluster",
        f"CAST({species_expr} AS STRING) AS start_species",
        "n",
        *[f"center[{i}] AS center_{feature}" for i, feature in enumerate(features)],
        "inertia",
        "n_iterations AS n_rounds",
    )


def property_segment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cleaned homes by location and year built, and compare the mean estimate error across segments."""
    features = ["latitude", "longitude", "yearbuilt"]
    homes = drop_incomplete_rows(load_homes(spark, data_dir, ["logerror", *features]))
    model = Segmentation.fit(homes, features, N_SEGMENTS)
    error_stats = materialize_with_metrics(
        aggregate(
            model.transform(homes),
            ["cluster"],
            {"n_sales": "count(*)", "mean_logerror": "avg(logerror)"},
        ),
        overall="sum(n_sales * mean_logerror) / sum(n_sales)",
    )
    overall_mean_expr = f"{sql.double(error_stats.figures['overall'])} AS overall_mean"
    segments_df = _get_cluster_centers(spark, model).join(error_stats.table, "cluster")
    return segments_df.selectExpr(
        "cluster",
        "n",
        "n_total",
        "center",
        "inertia",
        "mean_logerror",
        overall_mean_expr,
    )
