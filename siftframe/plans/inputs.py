"""Input tables and derived class columns shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siftframe.functions.scalars import bucketize_three_way
from siftframe.operators.cleaning import nan_to_null
from siftframe.operators.filters import drop_incomplete_rows
from siftframe.operators.joins import join_many_to_one
from siftframe.operators.reshaping import select_columns
from siftframe.runtime.sizes import repartition_if_small
from siftframe.runtime.workspace import materialize
from siftframe.sources import schemas
from siftframe.sources.catalog import load_table, load_tables

PROPERTIES = "properties_2017"
SALES = "predictions_2017"
SHOPPERS = "shoppers"
MEASUREMENTS = "measurements"

AREA = "calculatedfinishedsquarefeet"
LOT = "lotsizesquarefeet"
TAX_VALUE = "taxvaluedollarcnt"
PROPERTY_MEASURES = [
    field.name for field in schemas.PROPERTIES if field.dataType == schemas.DOUBLE
]
SHOPPER_MEASURES = ["age", "annual_income", "spending_score"]
FLOWER_MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

# A parcel with multiple sales appears once per distinct logerror.
SALE_KEY = ["parcelid", "logerror"]

# Sales before this date form the initial load for incremental and streaming jobs.
HISTORY_END_DATE = "2017-07-01"

# poolcnt is missing for parcels without a pool.
HAS_POOL_EXPR = "IF(poolcnt > 0 AND NOT isnan(poolcnt), 1, 0)"


def load_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, PROPERTIES)


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sales, including duplicates, with NaN converted to null."""
    return nan_to_null(load_table(spark, data_dir, SALES))


def load_sold_properties(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    require_error: bool = True,
) -> DataFrame:
    """Join sales to properties and return ``logerror`` with the given property columns, keeping duplicate sales."""
    tables = load_tables(spark, data_dir, [PROPERTIES, SALES])
    sales = drop_incomplete_rows(
        tables[SALES], ["logerror"] if require_error else []
    ).select(*SALE_KEY)
    properties = select_columns(tables[PROPERTIES], ["parcelid", *columns])
    return nan_to_null(
        join_many_to_one(sales, properties, ["parcelid"]).drop("parcelid")
    )


def materialize_sold_properties(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Materialize :func:`load_sold_properties` so that multi-pass ranking operators do not recompute the join."""
    return materialize(
        repartition_if_small(
            load_sold_properties(spark, data_dir, columns), load_sales(spark, data_dir)
        )
    )


def with_error_class(sales: DataFrame) -> DataFrame:
    """Add ``error_class`` by bucketing ``logerror`` into 'under', 'close' or 'over' at -0.03 and 0.03."""
    return sales.withColumn(
        "error_class",
        bucketize_three_way(col("logerror"), -0.03, 0.03, ("under", "close", "over")),
    )


def with_score_class(shoppers: DataFrame) -> DataFrame:
    """Add ``score_class`` by bucketing ``spending_score`` into the 'low', 'middle' or 'high' third of its scale."""
    return shoppers.withColumn(
        "score_class",
        bucketize_three_way(col("spending_score"), 34, 66, ("low", "middle", "high")),
    )


def _non_finite_to_null_sql(table: str, columns: Sequence[str]) -> str:
    return f"SELECT * REPLACE ({', '.join(f'IF(isfinite({x}), {x}, NULL) AS {x}' for x in columns)}) FROM {table}"


PROPERTIES_SQL = _non_finite_to_null_sql(PROPERTIES, PROPERTY_MEASURES)
SALES_SQL = _non_finite_to_null_sql(SALES, ["logerror"])
MEASUREMENTS_SQL = _non_finite_to_null_sql(MEASUREMENTS, FLOWER_MEASURES)

ERROR_CLASS_SQL = """
CASE WHEN logerror < -0.03::DOUBLE THEN 'under' WHEN logerror > 0.03::DOUBLE THEN 'over'
     WHEN logerror IS NOT NULL THEN 'close' END
"""

SOLD_PROPERTIES_SQL = f"""
SELECT *, {ERROR_CLASS_SQL} AS error_class FROM ({SALES_SQL}) JOIN ({PROPERTIES_SQL}) USING (parcelid)
"""

# Summary statistics for a column named x.
STATISTICS_SQL = """
avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
"""


def unpivot_sql(
    table: str, measures: Sequence[str], id_columns: Sequence[str] = ()
) -> str:
    """Build DuckDB SQL that unpivots ``measures`` into rows of ``id_columns``, ``measure`` and its value ``x``."""
    id_columns_sql = "".join(f"{column}, " for column in id_columns)
    selects = [
        f"SELECT {id_columns_sql}'{name}' AS measure, {name}::DOUBLE AS x FROM {table}"
        for name in measures
    ]
    return " UNION ALL ".join(selects)


def padded_unpivot_sql(table: str, measures: Sequence[str]) -> str:
    """Extend :func:`unpivot_sql` with one null row per measure, so each has a group even if the table is empty."""
    return f"{unpivot_sql(table, measures)} UNION ALL SELECT unnest({list(measures)}), NULL"
