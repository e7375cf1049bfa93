"""Profile missing values and value distributions in the raw tables before cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from siftframe.operators.binning import histograms
from siftframe.operators.distributions import box_plot_stats
from siftframe.operators.joins import join_lookups
from siftframe.operators.profiling import (
    cell_indicators,
    distinct_values,
    frequencies,
    missing_by_column,
    top_missing_columns,
    ranked_value_counts,
    missing_count_distribution,
    value_counts,
    profile_zeros_and_nulls,
)
from siftframe.operators.quantiles import STATISTICS, describe
from siftframe.operators.reshaping import aggregate
from siftframe.plans.acquisition import (
    ACQUIRE_PROPERTIES_SQL,
    SOURCE_TABLES,
    assemble_properties,
    load_wide_properties,
    get_properties_cache,
)
from siftframe.plans.inputs import (
    AREA,
    PROPERTIES,
    PROPERTIES_SQL,
    PROPERTY_MEASURES,
    SHOPPER_MEASURES,
    SHOPPERS,
    STATISTICS_SQL,
    TAX_VALUE,
    padded_unpivot_sql,
    load_properties,
)
from siftframe.runtime.concurrency import run_concurrently
from siftframe.runtime.workspace import materialize, resolve_output_path
from siftframe.sources import schemas
from siftframe.sources.catalog import load_table, load_tables
from siftframe.sources.versions import publish

ROW_IDENTIFIERS = ("parcelid", "id")
HEADLINE_MEASURES = ["bedroomcnt", AREA, "logerror", TAX_VALUE]
ZERO_MEANS_UNKNOWN = [
    "bedroomcnt",
    "bathroomcnt",
    "roomcnt",
    "unitcnt",
    "garagetotalsqft",
]
GAPPY_CATEGORIES = ["unitcnt", "buildingqualitytypeid", "heatingorsystemdesc"]
FREE_TEXT_CATEGORIES = ["propertycountylandusecode", "propertyzoningdesc"]


def _exclude_identifiers(columns: list[str]) -> list[str]:
    return [column for column in columns if column not in ROW_IDENTIFIERS]


def profile_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each column of the wide property table: data type, missing values and summary statistics.

    Also publishes ``value_counts``, ``histograms`` of the main measures, and ``missing_by_row``.
    """
    wide_df = materialize(
        assemble_properties(load_tables(spark, data_dir, SOURCE_TABLES))
    )

    def publish_details() -> None:
        tables = {
            "value_counts": value_counts(
                wide_df, _exclude_identifiers(wide_df.columns)
            ),
            "histograms": histograms(wide_df, HEADLINE_MEASURES),
            "missing_by_row": missing_count_distribution(wide_df),
        }
        publish(
            spark, resolve_output_path(spark, output_dir, "property_profile"), tables
        )

    statistics = run_concurrently(
        spark, {"statistics": lambda: describe(wide_df), "details": publish_details}
    )["statistics"]
    column_stats = statistics.withColumnRenamed("measure", "column_name").drop("n")
    return missing_by_column(wide_df).join(column_stats, "column_name", "left")


PROFILE_PROPERTIES_SQL = f"WITH acquired AS MATERIALIZED ({ACQUIRE_PROPERTIES_SQL})" + "UNION ALL".join(
    f"""
    SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type, count(*) AS n_rows,
           count({field.name}) AS n_present, n_rows - n_present AS n_missing,
           n_missing / nullif(n_rows, 0) AS fraction_missing, {STATISTICS_SQL}
    FROM (SELECT *, {field.name if isinstance(field.dataType, NumericType) else "NULL"}::DOUBLE AS x FROM acquired)
    """ for field in schemas.WIDE_PROPERTIES
)


def profile_shoppers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile shopper age, income and spending score: summary statistics, missing values and box-plot outliers.

    Also publishes ``gender_counts`` and 20-bin ``histograms``.
    """
    shoppers = load_table(spark, data_dir, SHOPPERS)

    def publish_details() -> None:
        tables = {
            "gender_counts": aggregate(shoppers, ["gender"], {"n": "count(*)"}),
            "histograms": histograms(shoppers, SHOPPER_MEASURES, bins=20),
        }
        publish(
            spark, resolve_output_path(spark, output_dir, "shopper_profile"), tables
        )

    box_stats = run_concurrently(
        spark,
        {
            "boxes": lambda: box_plot_stats(shoppers, SHOPPER_MEASURES),
            "details": publish_details,
        },
    )["boxes"]
    count_exprs = ["n AS n_present", f"{shoppers.count()} - n AS n_missing"]
    box_plot_exprs = [
        "whisker_low",
        "whisker_high",
        "n_low_outliers + n_high_outliers AS n_outliers",
    ]
    return box_stats.selectExpr("measure", *count_exprs, *STATISTICS, *box_plot_exprs)


PROFILE_SHOPPERS_SQL = f"""
WITH quartiles AS (
    SELECT *, quantile_cont(x, 0.25) OVER w AS low, quantile_cont(x, 0.75) OVER w AS high
    FROM ({padded_unpivot_sql("shoppers", SHOPPER_MEASURES)}) WINDOW w AS (PARTITION BY measure)
)
SELECT measure, count(x) AS n_present, (SELECT count(*) FROM shoppers) - count(x) AS n_missing, {STATISTICS_SQL},
       min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(x) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, x BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS inside FROM quartiles)
GROUP BY measure
"""


def value_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for every property column except the two row identifiers."""
    properties = load_properties(spark, data_dir)
    return value_counts(properties, _exclude_identifiers(properties.columns))


def _value_counts_sql(columns: list[str]) -> str:
    return "UNION ALL".join(f"""
        SELECT '{name}' AS column_name, {name if name in PROPERTY_MEASURES else "NULL"}::DOUBLE AS value_number,
               {"NULL" if name in PROPERTY_MEASURES else name}::VARCHAR AS value_text, count(*) AS n
        FROM parcels GROUP BY {name}
        """ for name in columns)


VALUE_COUNTS_ALL_SQL = f"""
WITH parcels AS ({PROPERTIES_SQL})
FROM ({_value_counts_sql(_exclude_identifiers(schemas.PROPERTIES.names))})
WHERE value_number IS NOT NULL OR value_text IS NOT NULL
"""


def value_counts_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts, including nulls, for the columns imputed during cleaning, ranked by frequency."""
    tables = load_tables(spark, data_dir, [PROPERTIES, "heatingorsystemtype"])
    properties = join_lookups(
        tables[PROPERTIES], {"heatingorsystemtypeid": tables["heatingorsystemtype"]}
    )
    counts = ranked_value_counts(properties, GAPPY_CATEGORIES, keep_missing=True)
    return counts.selectExpr(
        "column_name", "CAST(place AS INT) AS place", "value_number", "value_text", "n"
    )


VALUE_COUNTS_WITH_NULLS_SQL = f"""
WITH parcels AS (FROM ({PROPERTIES_SQL}) LEFT JOIN heatingorsystemtype USING (heatingorsystemtypeid))
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value_number, value_text)::INT AS place,
       value_number, value_text, n
FROM ({_value_counts_sql(GAPPY_CATEGORIES)})
"""


def distinct_use_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct county land use codes, unnormalized, with one null row if any code is missing."""
    return distinct_values(
        load_properties(spark, data_dir), "propertycountylandusecode"
    )


DISTINCT_USE_CODES_SQL = (
    "SELECT DISTINCT propertycountylandusecode FROM properties_2017"
)


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of each value in the two free-text categorical columns."""
    return frequencies(load_properties(spark, data_dir), FREE_TEXT_CATEGORIES)


FREQUENCY_TABLE_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS variable, {name} AS label, count(*) AS n,
           round_even(count(*) / sum(count(*)) OVER () * 100 * 100, 0) / 100 AS "percent"
    FROM properties_2017 WHERE {name} IS NOT NULL GROUP BY {name}
    """ for name in FREE_TEXT_CATEGORIES)


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and the non-missing and missing counts of every property column."""
    return missing_by_column(load_properties(spark, data_dir))


COLUMN_OVERVIEW_SQL = f"WITH parcels AS ({PROPERTIES_SQL})" + "UNION ALL".join(f"""
    SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type, count(*) AS n_rows,
           count({field.name}) AS n_present, n_rows - n_present AS n_missing,
           n_missing / nullif(n_rows, 0) AS fraction_missing
    FROM parcels
    """ for field in schemas.PROPERTIES)


def saved_copy_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the CSV cache with schema inference and report each column's inferred type and missing values."""
    cache = get_properties_cache(spark, output_dir)
    load_wide_properties(spark, data_dir, cache, cached=True)
    return missing_by_column(cache.read_without_schema())


def most_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 40 property columns with the most missing values."""
    return top_missing_columns(load_properties(spark, data_dir), 40)


MOST_MISSING_COLUMNS_SQL = f"""
SELECT row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS place, column_name, n_missing, fraction_missing
FROM ({COLUMN_OVERVIEW_SQL}) QUALIFY place <= 40
"""


def missing_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count property rows grouped by their number of missing values."""
    return missing_count_distribution(load_properties(spark, data_dir))


MISSING_BY_ROW_SQL = f"""
SELECT ({" + ".join(f"({name} IS NULL)::INT" for name in schemas.PROPERTIES.names)}) AS n_columns_missing,
       count(*) AS n_rows, n_columns_missing / {len(schemas.PROPERTIES)} AS fraction_columns_missing
FROM ({PROPERTIES_SQL}) GROUP BY n_columns_missing
"""


def missing_cell_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-parcel missing and zero indicators for room counts and areas, for use as model features."""
    return cell_indicators(
        load_properties(spark, data_dir), ["parcelid"], ZERO_MEANS_UNKNOWN
    )


_CELL_FLAGS_SQL = ", ".join(
    f"({name} IS NULL)::INT AS {name}_missing, ({name} IS NOT DISTINCT FROM 0)::INT AS {name}_zero"
    for name in ZERO_MEANS_UNKNOWN
)

MISSING_CELL_FLAGS_SQL = f"SELECT parcelid, {_CELL_FLAGS_SQL} FROM ({PROPERTIES_SQL})"


def zero_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the zero and null counts of every property column, ranked by descending null count."""
    return profile_zeros_and_nulls(load_properties(spark, data_dir))


_ZERO_COUNTS_SQL = "UNION ALL".join(f"""
    SELECT '{field.name}' AS column_name,
           count(*) FILTER ({"false" if field.dataType == schemas.STRING else f"{field.name}::DOUBLE = 0"}) AS n_zero
    FROM properties_2017
    """ for field in schemas.PROPERTIES)

ZERO_NULL_REPORT_SQL = f"""
SELECT column_name, row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS place, data_type, n_zero,
       n_missing AS n_null, round_even(100 * n_null / nullif(n_rows, 0) * 10, 0) / 10 AS percent_null,
       n_zero + n_null AS n_zero_or_null,
       round_even(100 * n_zero_or_null / nullif(n_rows, 0) * 10, 0) / 10 AS percent_zero_or_null,
       n_rows, count(*) OVER ()::INT AS n_columns, count(nullif(n_missing, 0)) OVER ()::INT AS n_columns_with_nulls
FROM ({COLUMN_OVERVIEW_SQL}) JOIN ({_ZERO_COUNTS_SQL}) USING (column_name)
"""
