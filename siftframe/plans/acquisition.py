"""Build the wide table of sold properties from the star schema, save it, and keep it up to date."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siftframe.functions import sql
from siftframe.operators.cleaning import nan_to_null
from siftframe.operators.filters import drop_incomplete_rows
from siftframe.operators.grouping import last_row_per_key, latest_date_per_key
from siftframe.operators.joins import join_lookups, join_many_to_one
from siftframe.operators.reshaping import aggregate, select_columns
from siftframe.plans.inputs import (
    HISTORY_END_DATE,
    PROPERTIES,
    PROPERTIES_SQL,
    SALE_KEY,
    SALES,
    SALES_SQL,
    load_sales,
)
from siftframe.runtime.concurrency import run_concurrently
from siftframe.runtime.sizes import repartition_if_small
from siftframe.runtime.workspace import materialize, resolve_output_path
from siftframe.sources import schemas
from siftframe.sources.catalog import load_tables
from siftframe.sources.csv_files import CsvCache
from siftframe.sources.keyed_table import BatchId, MergeOnReadTable

SOURCE_TABLES = [PROPERTIES, SALES, *schemas.LOOKUPS]
LOOKUP_IDS = {f"{name}id": name for name in schemas.LOOKUPS}
COORDINATES = ["latitude", "longitude"]


def reduce_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate sales by sale key, keeping the latest transaction date."""
    return latest_date_per_key(sales, SALE_KEY, "transactiondate")


def get_last_sales_in_year(sales: DataFrame, year: int) -> DataFrame:
    """Return each parcel's latest sale in ``year``. Same-day ties are broken by the highest ``logerror``."""
    sales_in_year = sales.filter(
        f"transactiondate BETWEEN DATE '{year}-01-01' AND DATE '{year}-12-31'"
    )
    return last_row_per_key(
        sales_in_year, ["parcelid"], ["transactiondate", "logerror"]
    )


def join_sources(
    tables: Mapping[str, DataFrame], unique_parcel_sales: DataFrame | None = None
) -> DataFrame:
    """Join each sale to its property and to the descriptions from all lookup tables.

    ``tables`` holds the nine source tables by name, loaded from files or a database. By default the sales come from
    :func:`reduce_sales`, where ``parcelid`` may be a hot key. If given, ``unique_parcel_sales`` is used instead and
    must have at most one row per parcel. Lookups are joined last, so their text columns are never shuffled.
    """
    if unique_parcel_sales is None:
        sold_df = join_many_to_one(
            reduce_sales(tables[SALES]),
            tables[PROPERTIES],
            ["parcelid"],
            keys_from=tables[SALES],
        )
    else:
        sold_df = unique_parcel_sales.join(tables[PROPERTIES], "parcelid")
    lookups = {column: tables[name] for column, name in LOOKUP_IDS.items()}
    enriched_df = join_lookups(
        repartition_if_small(sold_df, tables[PROPERTIES]),
        lookups,
        keys_from=tables[PROPERTIES],
    )
    return nan_to_null(select_columns(enriched_df, schemas.WIDE_PROPERTIES.names))


def assemble_properties(
    tables: Mapping[str, DataFrame], unique_parcel_sales: DataFrame | None = None
) -> DataFrame:
    """Run :func:`join_sources` on the properties that have both latitude and longitude."""
    return join_sources(
        {**tables, PROPERTIES: drop_incomplete_rows(tables[PROPERTIES], COORDINATES)},
        unique_parcel_sales,
    )


def get_properties_cache(spark: SparkSession, output_dir: str | None) -> CsvCache:
    """Return the CSV cache of the wide table, shared by all jobs with the same ``output_dir``."""
    return CsvCache(
        spark,
        resolve_output_path(spark, output_dir, "acquired_properties"),
        schemas.WIDE_PROPERTIES,
    )


def load_wide_properties(
    spark: SparkSession, data_dir: str, copy: CsvCache, cached: bool = False
) -> DataFrame:
    """Load the wide table via its CSV cache. With ``cached``, a complete cache is used without reading any source."""
    return copy.load(
        lambda: assemble_properties(load_tables(spark, data_dir, SOURCE_TABLES)), cached
    )


def latest_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales to one row per ``parcelid`` and ``logerror``, keeping the latest transaction date."""
    return reduce_sales(load_sales(spark, data_dir))


LATEST_SALE_DATES_SQL = f"""
SELECT parcelid, logerror, max(transactiondate) AS transactiondate FROM ({SALES_SQL}) GROUP BY parcelid, logerror
"""


def _joined_sql(sales: str) -> str:
    lookup_joins = " ".join(
        f"LEFT JOIN {name} USING ({name}id)" for name in schemas.LOOKUPS
    )
    return f"SELECT * FROM ({PROPERTIES_SQL}) JOIN ({sales}) USING (parcelid) {lookup_joins}"


JOINED_SOURCES_SQL = _joined_sql(LATEST_SALE_DATES_SQL)
IS_LOCATED_SQL = " AND ".join(f"{coordinate} IS NOT NULL" for coordinate in COORDINATES)


def acquire_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the wide table of sold properties with coordinates, and overwrite its CSV cache.

    There is one row per ``parcelid`` and ``logerror``, so a parcel that was sold twice appears twice. The join is
    materialized once and returned directly, because CSV cannot distinguish empty strings from nulls.
    """
    properties = materialize(
        assemble_properties(load_tables(spark, data_dir, SOURCE_TABLES))
    )
    get_properties_cache(spark, output_dir).save(properties)
    return properties


ACQUIRE_PROPERTIES_SQL = f"{JOINED_SOURCES_SQL} WHERE {IS_LOCATED_SQL}"


def cached_property_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Exercise the lifecycle of the wide table's CSV cache: populate it on first use, refresh it, then read from it.

    The result matches :func:`acquire_properties`, except that empty strings become null.
    """
    cache = get_properties_cache(spark, output_dir)
    load_wide_properties(spark, data_dir, cache, cached=True)
    load_wide_properties(spark, data_dir, cache, cached=False)
    return load_wide_properties(spark, data_dir, cache, cached=True)


_TEXT_COLUMNS = [
    field.name for field in schemas.WIDE_PROPERTIES if field.dataType == schemas.STRING
]

CACHED_PROPERTY_LOAD_SQL = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)})
FROM ({ACQUIRE_PROPERTIES_SQL})
"""


def latest_sale_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table with one row per property that has coordinates, using its latest sale of 2017."""
    tables = load_tables(spark, data_dir, SOURCE_TABLES)
    return assemble_properties(tables, get_last_sales_in_year(tables[SALES], 2017))


_LAST_SALES_SQL = f"""
SELECT * FROM ({SALES_SQL}) WHERE year(transactiondate) = 2017
QUALIFY row_number() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC, logerror DESC NULLS LAST) = 1
"""

LATEST_SALE_PROPERTIES_SQL = f"{_joined_sql(_LAST_SALES_SQL)} WHERE {IS_LOCATED_SQL}"


def get_sales_table(spark: SparkSession, output_dir: str | None) -> MergeOnReadTable:
    """Return the persisted table of deduplicated sales, into which new batches are upserted."""
    return MergeOnReadTable(
        spark,
        resolve_output_path(spark, output_dir, "acquired_sales"),
        schemas.SALES.toDDL(),
        reduce_sales,
    )


def upsert_sales_batch(
    table: MergeOnReadTable, batch_df: DataFrame, batch_id: BatchId
) -> DataFrame:
    """Upsert a sales batch and return the merged table. ``outcome`` is each key's change versus all other batches."""
    table.upsert(batch_df, batch_id)
    other_batches_df, current_batch_df = table.read_apart(batch_id)
    combined_df = other_batches_df.selectExpr("*", "true AS is_old").unionByName(
        current_batch_df.selectExpr("*", "false AS is_old")
    )
    previous_date = "max(IF(is_old, transactiondate, NULL))"
    latest_date = "max(transactiondate)"
    outcome = f"IF(bool_or(is_old), IF({previous_date} <=> {latest_date}, 'unchanged', 'updated'), 'inserted')"
    return aggregate(
        combined_df, SALE_KEY, {"transactiondate": latest_date, "outcome": outcome}
    )


def content_id(rows: DataFrame) -> str:
    """Compute a batch ID from the row count and a content checksum, independent of row order and file layout."""
    checksum = (
        f"sum(CAST({sql.seeded_hash(rows, rows.columns, seed=0)} AS DECIMAL(28, 0)))"
    )
    return rows.selectExpr(f"concat_ws(':', count(*), {checksum})").first()[0]


def refresh_acquired_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the deduplicated sales from the first half of the year, then upsert all other sales as a second batch.

    Each key in the merged table is marked 'inserted', 'updated' or 'unchanged'. Batches are identified by content, so
    the job is idempotent: a rerun completes an interrupted merge, skips merged batches, and picks up any new sales.
    """
    sales = load_sales(spark, data_dir)
    history_df = sales.filter(f"transactiondate < DATE '{HISTORY_END_DATE}'")
    incremental_df = sales.filter(
        f"transactiondate >= DATE '{HISTORY_END_DATE}' OR transactiondate IS NULL"
    )
    batch_ids = run_concurrently(
        spark,
        {
            "history": partial(content_id, history_df),
            "later": partial(content_id, incremental_df),
        },
    )
    table = get_sales_table(spark, output_dir)
    table.upsert(history_df, batch_ids["history"])
    return upsert_sales_batch(table, incremental_df, batch_ids["later"])


REFRESH_ACQUIRED_SALES_SQL = f"""
SELECT parcelid, logerror, max(transactiondate) AS transactiondate,
       CASE WHEN max(transactiondate) < DATE '{HISTORY_END_DATE}' THEN 'unchanged'
            WHEN min(transactiondate) < DATE '{HISTORY_END_DATE}' THEN 'updated' ELSE 'inserted' END AS outcome
FROM ({SALES_SQL}) GROUP BY parcelid, logerror
"""
