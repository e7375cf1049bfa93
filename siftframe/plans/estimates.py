"""Approximate profiles of the property table with known error bounds, for when exact computation is too slow."""

from pyspark.sql import DataFrame, SparkSession

from siftframe.operators.outliers import flag_group_outliers
from siftframe.operators.significance import spearman
from siftframe.operators.sketches import (
    estimate_description,
    estimate_distinct_counts,
    estimate_top_values,
)
from siftframe.plans.inputs import (
    PROPERTY_MEASURES,
    TAX_VALUE,
    load_properties,
    materialize_sold_properties,
)
from siftframe.runtime.sizes import repartition_if_small


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every property measure in one scan, with quartile rank error within 0.05%."""
    summary = estimate_description(
        repartition_if_small(load_properties(spark, data_dir)),
        PROPERTY_MEASURES,
        rank_error=0.0005,
    )
    return summary.withColumnRenamed("measure", "column_name")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each column, to distinguish categorical columns from measures."""
    return estimate_distinct_counts(
        repartition_if_small(load_properties(spark, data_dir))
    )


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10 most frequent values per high-cardinality column, with count error within 0.05% of the total."""
    columns = [
        "regionidzip",
        "censustractandblock",
        "propertycountylandusecode",
        "propertyzoningdesc",
    ]
    return estimate_top_values(
        load_properties(spark, data_dir), columns, n=10, count_error=0.0005
    )


def approx_group_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag parcels whose tax value is an outlier within their zip area, using approximate quartiles."""
    parcels = load_properties(spark, data_dir).select(
        "parcelid", "regionidzip", TAX_VALUE
    )
    return flag_group_outliers(parcels, TAX_VALUE, ["regionidzip"], rank_error=0.002)


def approx_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the Spearman correlation of every property measure with the estimate error, to within 0.01."""
    sales = materialize_sold_properties(spark, data_dir, PROPERTY_MEASURES)
    correlations = spearman(sales, PROPERTY_MEASURES, "logerror", max_error=0.01)
    return correlations.selectExpr("variable AS measure", "n", "rho AS rho_estimate")
