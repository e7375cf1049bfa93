"""Standalone cleaning jobs for the raw property table: sparse data removal, imputation and outlier filtering."""

from pyspark.sql import DataFrame, SparkSession

from siftframe.functions import sql
from siftframe.operators.cleaning import fill_medians, drop_sparse_columns_and_rows
from siftframe.operators.outliers import (
    compute_fences,
    remove_outliers,
    trim_until_stable,
)
from siftframe.plans.inputs import (
    AREA,
    LOT,
    PROPERTIES_SQL,
    PROPERTY_MEASURES,
    TAX_VALUE,
    padded_unpivot_sql,
    load_properties,
    unpivot_sql,
)
from siftframe.runtime.workspace import resolve_output_path
from siftframe.sources import schemas
from siftframe.sources.versions import publish

QUALITY = "buildingqualitytypeid"
SIZE_MEASURES = [AREA, LOT, TAX_VALUE]


def drop_sparse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    column_share: float = 0.5,
    row_share: float = 0.7,
) -> DataFrame:
    """Drop columns, then rows, below their completeness thresholds, and publish the result as ``properties``.

    Returns each remaining parcel's non-missing count and missing column names, over the retained columns.
    """
    dense_df = drop_sparse_columns_and_rows(
        load_properties(spark, data_dir), column_share, row_share
    )
    publish(
        spark,
        resolve_output_path(spark, output_dir, "dense_properties"),
        {"properties": dense_df},
    )
    not_missing_exprs = {
        column: sql.is_not_missing(dense_df, column) for column in dense_df.columns
    }
    missing_name_exprs = [
        f"IF({condition}, NULL, {sql.text(column)})"
        for column, condition in not_missing_exprs.items()
    ]
    return dense_df.selectExpr(
        "parcelid",
        f"{len(not_missing_exprs)} AS n_columns_kept",
        f"{sql.count_true(list(not_missing_exprs.values()))} AS n_present",
        f"concat_ws(',', {', '.join(missing_name_exprs)}) AS missing_columns",
    )


_CELLS_SQL = " UNION ALL ".join(
    f"SELECT parcelid, {position} AS position, '{name}' AS name, {name} IS NOT NULL AS present FROM parcels"
    for position, name in enumerate(schemas.PROPERTIES.names)
)

DROP_SPARSE_SQL = f"""
WITH parcels AS ({PROPERTIES_SQL}),
kept AS (
    FROM ({_CELLS_SQL}) WINDOW w AS (PARTITION BY name)
    QUALIFY sum(present::INT) OVER w >= round_even(count(*) OVER w / 2, 0)
)
SELECT parcelid, count(*)::INT AS n_columns_kept, sum(present::INT)::INT AS n_present,
       coalesce(string_agg(name, ',' ORDER BY position) FILTER (NOT present), '') AS missing_columns
FROM kept GROUP BY parcelid HAVING n_present >= round_even(0.7::DOUBLE * n_columns_kept, 0)
"""


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing lot sizes and quality grades with their exact medians, and flag the imputed values."""
    properties = load_properties(spark, data_dir)
    flagged_df = properties.selectExpr(
        "parcelid",
        LOT,
        QUALITY,
        f"NOT {sql.is_not_missing(properties, LOT)} AS lot_was_missing",
        f"NOT {sql.is_not_missing(properties, QUALITY)} AS quality_was_missing",
    )
    return fill_medians(flagged_df, [LOT, QUALITY])


FILL_MEDIAN_SQL = f"""
SELECT parcelid, coalesce(p.{LOT}, median(p.{LOT}) OVER ()) AS {LOT},
       coalesce(p.{QUALITY}, median(p.{QUALITY}) OVER ()) AS {QUALITY},
       p.{LOT} IS NULL AS lot_was_missing, p.{QUALITY} IS NULL AS quality_was_missing
FROM ({PROPERTIES_SQL}) p
"""


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles and IQR outlier fences of every property measure."""
    return compute_fences(
        load_properties(spark, data_dir), PROPERTY_MEASURES
    ).withColumnRenamed("measure", "column_name")


IQR_FENCES_SQL = f"""
WITH parcels AS ({PROPERTIES_SQL})
SELECT measure AS column_name, count(x) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
       q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence
FROM ({padded_unpivot_sql("parcels", PROPERTY_MEASURES)}) GROUP BY measure
"""


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove parcels that are outliers in area, lot size or tax value, using per-column IQR fences."""
    return remove_outliers(
        load_properties(spark, data_dir).select("parcelid", *SIZE_MEASURES),
        SIZE_MEASURES,
    )


IQR_FILTER_SQL = f"""
WITH parcels AS ({PROPERTIES_SQL})
SELECT parcelid, {", ".join(SIZE_MEASURES)} FROM parcels WHERE parcelid IN (
    SELECT parcelid
    FROM ({unpivot_sql("parcels", SIZE_MEASURES, ["parcelid"])}) JOIN ({IQR_FENCES_SQL}) ON measure = column_name
    WHERE x > lower_fence AND x < upper_fence GROUP BY parcelid HAVING count(*) = {len(SIZE_MEASURES)}
)
"""


def repeated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove tax value outliers until convergence, and report the rows removed in each iteration."""
    trim_result = trim_until_stable(load_properties(spark, data_dir), TAX_VALUE)
    return trim_result.passes.withColumnRenamed("pass_no", "round_no")
