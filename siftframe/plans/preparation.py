"""Preprocessing jobs for modelling: categorical encoding, train/validation/test splits and feature scaling."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from siftframe.functions.columns import numeric_columns
from siftframe.operators.encoding import DummyEncoding, binary_indicator
from siftframe.operators.joins import join_lookups
from siftframe.operators.outliers import remove_outliers
from siftframe.operators.reshaping import with_expressions, select_columns
from siftframe.operators.scaling import Scaling
from siftframe.operators.splitting import (
    SPLIT,
    SplitSizes,
    split_features_and_target,
    holdout_sizes,
    split_tables,
    materialize_by_split,
    train_share_sizes,
    with_split,
)
from siftframe.plans.acquisition import SOURCE_TABLES, assemble_properties
from siftframe.plans.homes import clean_homes, get_key_columns, select_or_null
from siftframe.plans.inputs import (
    AREA,
    PROPERTIES,
    PROPERTIES_SQL,
    SHOPPER_MEASURES,
    SHOPPERS,
    TAX_VALUE,
    load_properties,
    load_sales,
)
from siftframe.runtime.workspace import new_scratch_path, resolve_output_path
from siftframe.sources import schemas
from siftframe.sources.catalog import load_table, load_tables
from siftframe.sources.versions import publish, read_published

LARGEST_COUNTY = 6037
Z_SCORES = {
    "latitude": "latitude_z",
    "longitude": "longitude_z",
    AREA: "area_z",
    TAX_VALUE: "value_z",
    "assessmentyear": "assessmentyear_z",
}


@dataclass(frozen=True)
class Prepared:
    """Unscaled rows with a ``split`` column, and a scaler fitted on the training split only."""

    rows: DataFrame
    scaling: Scaling

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str] | None,
        exclude_columns: Sequence[str],
        split_sizes_fn: Callable[[int], SplitSizes],
        seed: int,
    ) -> "Prepared":
        """Split ``df``, then fit a min-max scaler on all numeric columns except ``exclude_columns``."""
        split_df = materialize_by_split(with_split(df, key, split_sizes_fn, seed))
        return cls(
            split_df,
            Scaling.min_max(
                split_tables(split_df).train,
                numeric_columns(df, exclude=exclude_columns),
            ),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the scaled ``train``, ``validate`` and ``test`` splits, and the ``scaling`` table for new data."""
        splits = split_tables(self.scaling.transform(self.rows))
        return {
            **splits._asdict(),
            "scaling": self.scaling.to_table(self.rows.sparkSession),
        }


def prepare_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 123,
) -> DataFrame:
    """Split the cleaned homes 56/24/20 and apply a min-max scaler fitted on the training split.

    Publishes the splits and scaler. Returns each sale's split with its raw and scaled logerror, area and tax value.
    """
    homes = clean_homes(
        assemble_properties(load_tables(spark, data_dir, SOURCE_TABLES))
    )
    prepared = Prepared.of(
        homes, get_key_columns(homes), ["parcelid"], holdout_sizes, seed
    )
    publish(
        spark,
        resolve_output_path(spark, output_dir, "prepared_properties"),
        prepared.tables(),
    )

    scaled_names = {
        "logerror": "logerror_scaled",
        AREA: "area_scaled",
        TAX_VALUE: "value_scaled",
    }
    selected_df = select_or_null(prepared.rows, ["parcelid", *scaled_names, SPLIT])
    unscaled_df = with_expressions(
        selected_df, dict.fromkeys(scaled_names.values(), "CAST(NULL AS DOUBLE)")
    )
    return prepared.scaling.transform(
        unscaled_df,
        {
            column: scaled_names[column]
            for column in scaled_names
            if column in homes.columns
        },
    )


def prepare_shoppers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 123,
) -> DataFrame:
    """Remove outliers, dummy-encode gender, split 60/20/20 and apply a min-max scaler fitted on the training split.

    The IQR fences of income are applied to all three measures, which have the same order of magnitude. Publishes the
    splits and scaler. Returns each remaining shopper's split, gender indicators, and raw and scaled measures.
    """
    inliers_df = remove_outliers(
        load_table(spark, data_dir, SHOPPERS),
        SHOPPER_MEASURES,
        fences_from="annual_income",
    )
    gender_encoding = DummyEncoding.fit(inliers_df, "gender")
    prepared = Prepared.of(
        gender_encoding.transform(inliers_df),
        ["customer_id"],
        ["customer_id"],
        train_share_sizes,
        seed,
    )
    publish(
        spark,
        resolve_output_path(spark, output_dir, "prepared_shoppers"),
        prepared.tables(),
    )

    scaled_names = dict(
        zip(SHOPPER_MEASURES, ("age_scaled", "income_scaled", "score_scaled"))
    )
    gender_flags = gender_encoding.gathered(inliers_df).alias("gender_flags")
    return prepared.scaling.transform(
        prepared.rows.select("customer_id", *SHOPPER_MEASURES, gender_flags, SPLIT),
        scaled_names,
    )


def split_features_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, seed: int = 13
) -> DataFrame:
    """Binary-encode gender, split the shoppers 56/24/20, and separate the features from the spending score target.

    Publishes the full ``train`` split for exploration, plus ``<split>_features`` and ``<split>_target`` per split.
    """
    shoppers = binary_indicator(
        load_table(spark, data_dir, SHOPPERS), "gender", "Male", "is_male"
    )
    split_df = materialize_by_split(with_split(shoppers, ["customer_id"], seed=seed))
    splits = split_tables(split_df)
    tables = {"train": splits.train}
    for name, subset_df in splits._asdict().items():
        features, target = split_features_and_target(
            subset_df, ["customer_id"], "spending_score"
        )
        tables |= {f"{name}_features": features, f"{name}_target": target}
    publish(spark, resolve_output_path(spark, output_dir, "shopper_sets"), tables)
    return split_df


def split_by_holdout(
    spark: SparkSession, data_dir: str, *, seed: int = 123
) -> DataFrame:
    """Assign the sales, which have no unique key, to splits of exactly 56, 24 and 20 percent."""
    return with_split(load_sales(spark, data_dir), key=None, seed=seed)


def split_by_train_share(
    spark: SparkSession, data_dir: str, *, seed: int = 123
) -> DataFrame:
    """Assign all shoppers, without preprocessing, to splits of exactly 60, 20 and 20 percent."""
    return with_split(
        load_table(spark, data_dir, SHOPPERS), ["customer_id"], train_share_sizes, seed
    )


def dummy_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dummy-encode each parcel's land use, dropping the first observed level.

    Publishes ``properties`` with one added column per indicator, and returns the indicators as an array.
    """
    tables = load_tables(spark, data_dir, [PROPERTIES, "propertylandusetype"])
    properties = join_lookups(
        tables[PROPERTIES], {"propertylandusetypeid": tables["propertylandusetype"]}
    )
    land_uses = properties.select("parcelid", "propertylandusedesc")
    encoding = DummyEncoding.fit(land_uses, "propertylandusedesc")
    publish(
        spark,
        resolve_output_path(spark, output_dir, "encoded_land_use"),
        {"properties": encoding.transform(properties)},
    )
    return land_uses.withColumn("indicators", encoding.as_array())


DUMMY_ENCODE_SQL = """
WITH parcels AS (
    SELECT parcelid, propertylandusedesc
    FROM properties_2017 LEFT JOIN propertylandusetype USING (propertylandusetypeid)
)
SELECT parcelid, propertylandusedesc,
       [(level IS NOT DISTINCT FROM propertylandusedesc)::INT FOR level IN coalesce(levels[2:], [])] AS indicators
FROM (
    SELECT *, (SELECT list_sort(list_distinct(list(propertylandusedesc))) FROM parcels) AS levels FROM parcels
)
"""


def min_max_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a min-max scaler on the largest county, publish it as ``scaling``, and apply it to every parcel."""
    properties = load_properties(spark, data_dir)
    columns = numeric_columns(properties, exclude=["parcelid"])
    scaler = Scaling.min_max(properties.filter(f"fips = {LARGEST_COUNTY}"), columns)
    publish(
        spark,
        resolve_output_path(spark, output_dir, "min_max_scaling"),
        {"scaling": scaler.to_table(spark)},
    )
    return scaler.transform(
        properties.selectExpr(
            "parcelid", f"fips <=> {LARGEST_COUNTY} AS is_train", *columns
        )
    )


_MIN_MAX_COLUMNS_SQL = ", ".join(
    f"({name}::DOUBLE - min({name}) FILTER (is_train) OVER ())"
    f" / coalesce(nullif(max({name}) FILTER (is_train) OVER () - min({name}) FILTER (is_train) OVER (), 0), 1)"
    f" AS {name}"
    for name in schemas.PROPERTIES.names[1:]
    if isinstance(schemas.PROPERTIES[name].dataType, NumericType)
)

MIN_MAX_SCALE_SQL = f"""
SELECT parcelid, is_train, {_MIN_MAX_COLUMNS_SQL}
FROM (SELECT *, fips IS NOT DISTINCT FROM {LARGEST_COUNTY} AS is_train FROM ({PROPERTIES_SQL}))
"""


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert coordinates, area, tax value and assessment year to z-scores, and publish the scaler as ``scaling``.

    Load the fitted scaler with ``Scaling.from_table`` and call ``inverse`` to restore the original units.
    """
    properties = load_properties(spark, data_dir)
    scaler = Scaling.standard(properties, list(Z_SCORES))
    publish(
        spark,
        resolve_output_path(spark, output_dir, "standard_scaling"),
        {"scaling": scaler.to_table(spark)},
    )
    return select_columns(
        scaler.transform(properties, Z_SCORES), ["parcelid", *Z_SCORES.values()]
    )


_Z_SCORES_SQL = ", ".join(
    f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS {scaled_name}"
    for name, scaled_name in Z_SCORES.items()
)

STANDARD_SCALE_SQL = f"SELECT parcelid, {_Z_SCORES_SQL} FROM ({PROPERTIES_SQL})"


def restore_scaled_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inverse-transform the z-scores from :func:`standard_scale` to original units, using only the published scaler."""
    output_dir = output_dir or new_scratch_path(spark, "restored_measures")
    scaled_df = standard_scale(spark, data_dir, output_dir)
    published = read_published(
        spark, resolve_output_path(spark, output_dir, "standard_scaling"), ["scaling"]
    )
    return select_columns(
        Scaling.from_table(published["scaling"]).inverse(scaled_df, Z_SCORES),
        ["parcelid", *Z_SCORES],
    )


RESTORE_SCALED_MEASURES_SQL = (
    f"SELECT parcelid, {', '.join(Z_SCORES)} FROM ({PROPERTIES_SQL})"
)
