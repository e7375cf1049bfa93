"""Chart aggregates, computed over the full dataset."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from siftframe.functions.columns import numeric_columns
from siftframe.operators.binning import histograms, pair_counts, scatter_counts
from siftframe.operators.contingency import flag_rates
from siftframe.operators.distributions import (
    box_plot_stats,
    kernel_densities,
    letter_value_table,
    sample_swarm_points,
)
from siftframe.operators.filters import drop_incomplete_rows
from siftframe.operators.reshaping import with_expressions, select_numeric
from siftframe.plans.homes import CLEAN_PROPERTIES_SQL, HOME_COLUMNS, load_homes
from siftframe.plans.inputs import (
    AREA,
    FLOWER_MEASURES,
    HAS_POOL_EXPR,
    MEASUREMENTS,
    MEASUREMENTS_SQL,
    PROPERTIES_SQL,
    SOLD_PROPERTIES_SQL,
    TAX_VALUE,
    load_properties,
    load_sold_properties,
    unpivot_sql,
    with_error_class,
)
from siftframe.runtime.workspace import materialize
from siftframe.sources import schemas
from siftframe.sources.catalog import load_table


def _get_numeric_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, NumericType)]


def _ranges_sql(values_sql: str, groups: str = "") -> str:
    """Build SQL that adds each measure's axis bounds, ``low`` and ``high``, to its non-null (measure, x) rows."""
    return f"""
    SELECT {groups} measure, x, min(x) OVER w - IF(min(x) OVER w = max(x) OVER w, 0.5, 0) AS low,
           max(x) OVER w + IF(min(x) OVER w = max(x) OVER w, 0.5, 0) AS high
    FROM ({values_sql}) WHERE x IS NOT NULL WINDOW w AS (PARTITION BY measure)
    """


def _histograms_sql(source_sql: str, measures: list[str], bins: int) -> str:
    return f"""
    WITH source AS MATERIALIZED ({source_sql}), ranged AS ({_ranges_sql(unpivot_sql("source", measures))}),
    counts AS (
        SELECT measure, least(floor((x - low) * {bins} / (high - low)), {bins - 1})::INT AS bin, count(*) AS n
        FROM ranged GROUP BY ALL
    )
    SELECT measure AS column_name, bin, low + bin * (high - low) / {bins} AS bin_low,
           low + (bin + 1) * (high - low) / {bins} AS bin_high, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range({bins}))::INT AS bin FROM (SELECT DISTINCT measure, low, high FROM ranged))
    LEFT JOIN counts USING (measure, bin)
    """


def sale_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-bin histograms of bedroom count, finished area, estimate error and tax value over all sales."""
    sales = materialize(
        load_sold_properties(
            spark, data_dir, ["bedroomcnt", AREA, TAX_VALUE], require_error=False
        )
    )
    return histograms(sales, sales.columns).withColumnRenamed("measure", "column_name")


SALE_HISTOGRAMS_SQL = _histograms_sql(
    SOLD_PROPERTIES_SQL, ["bedroomcnt", AREA, "logerror", TAX_VALUE], 10
)


def histogram_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram for every numeric column of the property table."""
    properties = load_properties(spark, data_dir)
    return histograms(
        properties, numeric_columns(properties), bins=20
    ).withColumnRenamed("measure", "column_name")


HISTOGRAM_ALL_SQL = _histograms_sql(
    PROPERTIES_SQL, _get_numeric_columns(schemas.PROPERTIES), 20
)


def clean_property_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram for every numeric column of the cleaned homes, to reveal remaining outliers."""
    numeric_df = select_numeric(load_homes(spark, data_dir, HOME_COLUMNS))
    return histograms(numeric_df, numeric_df.columns, bins=20).withColumnRenamed(
        "measure", "column_name"
    )


CLEAN_PROPERTY_HISTOGRAMS_SQL = _histograms_sql(
    CLEAN_PROPERTIES_SQL,
    [
        name
        for name in _get_numeric_columns(schemas.WIDE_PROPERTIES)
        if name in HOME_COLUMNS
    ],
    20,
)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier counts of tax value per zip area."""
    parcels = drop_incomplete_rows(load_properties(spark, data_dir), [TAX_VALUE])
    return box_plot_stats(parcels, [TAX_VALUE], ["regionidzip"]).drop(
        "measure", "mean", "std", "min_value", "max_value"
    )


BOX_STATS_SQL = f"""
WITH parcels AS (SELECT regionidzip, {TAX_VALUE} AS x FROM ({PROPERTIES_SQL}) WHERE x IS NOT NULL),
zips AS (
    SELECT regionidzip, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM parcels GROUP BY regionidzip
)
SELECT regionidzip, count(*) AS n, q1, median, q3,
       min(x) FILTER (x >= low) AS whisker_low, max(x) FILTER (x <= high) AS whisker_high,
       count(*) FILTER (x < low) AS n_low_outliers, count(*) FILTER (x > high) AS n_high_outliers
FROM parcels JOIN zips USING (regionidzip) GROUP BY regionidzip, q1, median, q3
"""


def rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tax delinquency rate per error class, with a 95% confidence interval and the overall rate."""
    sales = with_error_class(
        load_sold_properties(spark, data_dir, ["taxdelinquencyflag"])
    )
    rates = flag_rates(
        with_expressions(sales, {"overdue": "taxdelinquencyflag <=> 'Y'"}),
        ["overdue"],
        "error_class",
    )
    return rates.select("error_class", "n", "rate", "ci_low", "ci_high", "overall_rate")


RATE_BY_GROUP_SQL = f"""
SELECT error_class, count(*) AS n, avg(overdue) AS rate, rate - 1.96 * stddev_samp(overdue) / sqrt(n) AS ci_low,
       rate + 1.96 * stddev_samp(overdue) / sqrt(n) AS ci_high,
       sum(sum(overdue)) OVER () / sum(count(*)) OVER () AS overall_rate
FROM (SELECT error_class, (taxdelinquencyflag IS NOT DISTINCT FROM 'Y')::INT AS overdue FROM ({SOLD_PROPERTIES_SQL}))
WHERE error_class IS NOT NULL GROUP BY error_class
"""


def letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the letter values (successive tail quantiles) of tax value per error class."""
    sales = with_error_class(load_sold_properties(spark, data_dir, [TAX_VALUE]))
    return letter_value_table(
        materialize(sales.drop("logerror")), [TAX_VALUE], ["error_class"]
    ).drop("measure")


def _letter_values_sql(values_sql: str, groups: str) -> str:
    def quantile_sql(p: str) -> str:
        position = f"((n - 1) * ({p}))"
        lower = f"sorted[1 + floor({position})::BIGINT]"
        upper = f"sorted[1 + ceil({position})::BIGINT]"
        return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"

    return f"""
    SELECT {groups}, depth, n, {quantile_sql("pow(2, -depth - 1)")} AS lower_value,
           {quantile_sql("1 - pow(2, -depth - 1)")} AS upper_value, median
    FROM (
        SELECT *, unnest(generate_series(1, greatest(1, floor(log2(n))::INT - 3)))::INT AS depth FROM (
            SELECT {groups}, count(*) AS n, list(x ORDER BY x) AS sorted, median(x) AS median
            FROM ({values_sql}) WHERE x IS NOT NULL GROUP BY {groups}
        )
    )
    """


LETTER_VALUES_SQL = f"""
WITH sales AS (SELECT error_class, {TAX_VALUE} AS x FROM ({SOLD_PROPERTIES_SQL}) WHERE error_class IS NOT NULL)
SELECT *, (SELECT avg(x) FROM sales) AS overall_mean FROM ({_letter_values_sql("FROM sales", "error_class")})
"""


def measure_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the letter values of every flower measurement per species, for side-by-side comparison."""
    letter_values_df = letter_value_table(
        load_table(spark, data_dir, MEASUREMENTS), FLOWER_MEASURES, ["species"]
    )
    return letter_values_df.withColumnRenamed("measure", "measurement").drop(
        "overall_mean"
    )


MEASURE_DISTRIBUTIONS_SQL = f"""
WITH flowers AS (FROM ({MEASUREMENTS_SQL}) WHERE species IS NOT NULL)
SELECT measure AS measurement, * EXCLUDE (measure)
FROM ({_letter_values_sql(unpivot_sql("flowers", FLOWER_MEASURES, ["species"]), "measure, species")})
"""


def swarm_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 200 finished areas per county and pool flag for a swarm plot, and include the overall mean."""
    properties = with_expressions(
        load_properties(spark, data_dir), {"has_pool": HAS_POOL_EXPR}
    )
    return sample_swarm_points(
        properties, ["parcelid"], [AREA], ["fips", "has_pool"], n=200
    ).selectExpr(
        "fips",
        "has_pool",
        "draw_no",
        "parcelid",
        f"value AS {AREA}",
        "n_group",
        "overall_mean",
    )


def scatter_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin finished area against estimate error on a 50x50 grid, with counts per error class, for a scatter plot."""
    sales = with_error_class(materialize(load_sold_properties(spark, data_dir, [AREA])))
    return scatter_counts(sales, [AREA], "logerror", ["error_class"], bins=50).drop(
        "x_measure", "y_measure"
    )


SCATTER_BINS_SQL = f"""
WITH sales AS MATERIALIZED (
    SELECT row_number() OVER () AS sale, * FROM ({SOLD_PROPERTIES_SQL})
    WHERE {AREA} IS NOT NULL AND logerror IS NOT NULL
),
binned AS (
    SELECT sale, error_class, measure, least(floor((x - low) * 50 / (high - low)), 49)::INT AS bin,
           low + (bin + 0.5) * (high - low) / 50 AS mid
    FROM ({_ranges_sql(unpivot_sql("sales", [AREA, "logerror"], ["sale", "error_class"]), "sale, error_class,")})
)
SELECT x.error_class, x.bin AS x_bin, y.bin AS y_bin, x.mid AS x_mid, y.mid AS y_mid, count(*) AS n
FROM binned x JOIN binned y USING (sale) WHERE x.measure = '{AREA}' AND y.measure = 'logerror' GROUP BY ALL
"""


def violin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of finished area per county and pool flag, for split violin plots."""
    properties = with_expressions(
        load_properties(spark, data_dir), {"has_pool": HAS_POOL_EXPR}
    )
    return kernel_densities(properties, [AREA], ["fips", "has_pool"]).drop("measure")


VIOLIN_DENSITY_SQL = f"""
WITH parcels AS (SELECT fips, {HAS_POOL_EXPR} AS has_pool, {AREA} AS x FROM ({PROPERTIES_SQL}) WHERE x IS NOT NULL),
violins AS (
    SELECT fips, has_pool, count(*) AS n, stddev_samp(x) * pow(n, -0.2) AS bandwidth,
           min(x) - 2 * bandwidth AS low, max(x) + 2 * bandwidth AS high
    FROM parcels GROUP BY fips, has_pool HAVING min(x) < max(x)
),
grid AS (
    SELECT fips, has_pool, grid_no, n, bandwidth, low + grid_no * (high - low) / 99 AS grid_value
    FROM (SELECT *, unnest(range(100))::INT AS grid_no FROM violins)
)
SELECT * REPLACE (IF(density < 1e-100, 0, density) AS density) FROM (
    SELECT grid.*, sum(exp(-pow((grid_value - x) / bandwidth, 2) / 2) / (n * bandwidth * sqrt(2 * pi()))) AS density
    FROM grid JOIN parcels USING (fips, has_pool) GROUP BY ALL
)
"""


def pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin every pair of flower measurements on a 20x20 grid, with counts per species, for a pair plot."""
    return pair_counts(
        load_table(spark, data_dir, MEASUREMENTS), FLOWER_MEASURES, ["species"]
    ).drop("x_mid", "y_mid")


PAIR_GRID_SQL = f"""
WITH flowers AS (FROM ({MEASUREMENTS_SQL}) WHERE species IS NOT NULL),
binned AS (
    SELECT row_id, species, measure, min(x) OVER w AS low, max(x) OVER w AS high,
           IF(low = high, 10, least(floor((x - low) * 20 / (high - low)), 19))::INT AS bin
    FROM ({unpivot_sql("flowers", FLOWER_MEASURES, ["row_id", "species"])})
    WHERE x IS NOT NULL WINDOW w AS (PARTITION BY measure)
)
SELECT x.measure AS x_measure, y.measure AS y_measure, x.species, x.bin AS x_bin, y.bin AS y_bin, count(*) AS n
FROM binned x JOIN binned y USING (row_id)
WHERE (x.measure, y.measure) IN {tuple(combinations_with_replacement(FLOWER_MEASURES, 2))} GROUP BY ALL
"""
