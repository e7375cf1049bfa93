"""Exploratory jobs for large tables: shapes, head and tail previews, sampling, unpivoting and outer joins."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siftframe.operators.cleaning import nan_to_null
from siftframe.operators.joins import outer_join_with_origin
from siftframe.operators.ordering import head, tail
from siftframe.operators.profiling import shapes
from siftframe.operators.reshaping import aggregate, melt
from siftframe.operators.sampling import sample
from siftframe.plans.inputs import (
    FLOWER_MEASURES,
    MEASUREMENTS,
    MEASUREMENTS_SQL,
    PROPERTIES,
    PROPERTIES_SQL,
    SALES,
    SHOPPERS,
    TAX_VALUE,
    load_properties,
    unpivot_sql,
)
from siftframe.runtime.concurrency import run_concurrently
from siftframe.sources.catalog import load_table, load_tables, read_dataset
from siftframe.sources.schemas import TABLES


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and cells of every dataset."""
    return shapes(
        run_concurrently(
            spark,
            {name: partial(read_dataset, spark, data_dir, name) for name in TABLES},
        )
    )


TABLE_SHAPES_SQL = "UNION ALL".join(f"""
    SELECT *, n_rows * n_columns AS n_cells FROM (
        SELECT '{name}' AS table_name, count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE {name}))::INT AS n_columns
        FROM {name}
    )
    """ for name in TABLES)


def head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five rows of the property table, ordered by ``parcelid``."""
    properties = nan_to_null(load_properties(spark, data_dir))
    head_df = head(properties, ["parcelid"]).selectExpr("'head' AS side", "*")
    return head_df.unionByName(
        tail(properties, ["parcelid"]).selectExpr("'tail' AS side", "*")
    )


HEAD_AND_TAIL_SQL = f"""
SELECT side, row_number() OVER (PARTITION BY side ORDER BY parcelid)::INT AS place, * EXCLUDE (side) FROM (
    (SELECT 'head' AS side, * FROM ({PROPERTIES_SQL}) ORDER BY parcelid LIMIT 5)
    UNION ALL (SELECT 'tail', * FROM ({PROPERTIES_SQL}) ORDER BY parcelid DESC LIMIT 5)
)
"""


def sample_rows(
    spark: SparkSession, data_dir: str, *, n: int = 15, seed: int = 0
) -> DataFrame:
    """Randomly sample exactly ``n`` shoppers without replacement."""
    return sample(load_table(spark, data_dir, SHOPPERS), ["customer_id"], n, seed)


def melt_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the flower measurements to long format, with one row per flower and measurement."""
    return melt(
        load_table(spark, data_dir, MEASUREMENTS),
        ["row_id", "species"],
        FLOWER_MEASURES,
        "measurement",
    )


MELT_MEASUREMENTS_SQL = f"""
WITH flowers AS ({MEASUREMENTS_SQL})
SELECT row_id, species, measure AS measurement, x AS value
FROM ({unpivot_sql("flowers", FLOWER_MEASURES, ["row_id", "species"])})
"""


def align_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join tax values with per-parcel sales aggregates, keeping unsold parcels and unmatched sales."""
    tables = load_tables(spark, data_dir, [PROPERTIES, SALES])
    tax_values = nan_to_null(tables[PROPERTIES].select("parcelid", TAX_VALUE))
    sales = aggregate(
        tables[SALES],
        ["parcelid"],
        {"n_sales": "count(*)", "last_sale": "max(transactiondate)"},
    )
    return outer_join_with_origin(tax_values, sales, ["parcelid"])


ALIGN_BY_KEY_SQL = f"""
SELECT parcelid, {TAX_VALUE}, n_sales, last_sale,
       CASE WHEN s.parcelid IS NULL THEN 'left' WHEN p.parcelid IS NULL THEN 'right' ELSE 'both' END AS found_in
FROM ({PROPERTIES_SQL}) p FULL JOIN (
    SELECT parcelid, count(*) AS n_sales, max(transactiondate) AS last_sale FROM predictions_2017 GROUP BY parcelid
) s USING (parcelid)
"""
