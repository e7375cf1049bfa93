"""Grouped statistics, exact percentiles, ranks and contingency tables."""

from pyspark.sql import DataFrame, SparkSession

from siftframe.operators.classes import QuantileClasses
from siftframe.operators.contingency import Crosstab
from siftframe.operators.grouping import means_by_group
from siftframe.operators.quantiles import QUARTILES, describe, compute_quantiles
from siftframe.operators.ranks import with_mid_ranks
from siftframe.operators.reports import class_summary_table
from siftframe.operators.reshaping import with_expressions
from siftframe.plans.inputs import (
    AREA,
    HAS_POOL_EXPR,
    LOT,
    PROPERTIES,
    PROPERTIES_SQL,
    SALES,
    SALES_SQL,
    SOLD_PROPERTIES_SQL,
    STATISTICS_SQL,
    TAX_VALUE,
    padded_unpivot_sql,
    load_properties,
    load_sales,
    unpivot_sql,
    materialize_sold_properties,
)
from siftframe.sources.catalog import load_tables

TAX_MEASURES = [TAX_VALUE, "taxamount"]
SALE_FLAGS = {
    "has_pool": HAS_POOL_EXPR,
    "tax_delinquent": "IF(taxdelinquencyflag = 'Y', 1, 0)",
}


def describe_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize area, tax value and tax amount per zip code, with exact quartiles regardless of group size."""
    return describe(
        load_properties(spark, data_dir), [AREA, *TAX_MEASURES], ["regionidzip"]
    )


DESCRIBE_BY_GROUP_SQL = f"""
WITH parcels AS ({PROPERTIES_SQL})
SELECT regionidzip, measure, count(x) AS n, {STATISTICS_SQL}
FROM ({unpivot_sql("parcels", [AREA, *TAX_MEASURES], ["regionidzip"])})
WHERE regionidzip IS NOT NULL GROUP BY regionidzip, measure
"""


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles 0 to 100 of the estimate error, tax value and tax amount."""
    tables = load_tables(spark, data_dir, [PROPERTIES, SALES])
    combined_df = (
        tables[SALES]
        .select("logerror")
        .unionByName(tables[PROPERTIES].select(*TAX_MEASURES), True)
    )
    quantiles_df = compute_quantiles(
        combined_df, ["logerror", *TAX_MEASURES], range(101), out_of=100
    )
    return quantiles_df.selectExpr(
        "measure", "CAST(point AS INT) AS percentile", "n", "value"
    )


EXACT_QUANTILES_SQL = f"""
WITH parcels AS ({PROPERTIES_SQL}), sales AS ({SALES_SQL})
SELECT measure, unnest(range(101))::INT AS percentile, n, unnest(cuts) AS value FROM (
    SELECT measure, count(x) AS n, quantile_cont(x, {[percentile / 100 for percentile in range(101)]}) AS cuts
    FROM ({padded_unpivot_sql("sales", ["logerror"])} UNION ALL {padded_unpivot_sql("parcels", TAX_MEASURES)})
    GROUP BY measure
)
"""


def average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales globally by estimate error, assigning ties their average rank."""
    return with_mid_ranks(
        load_sales(spark, data_dir).filter("logerror IS NOT NULL"),
        {"logerror": "mid_rank"},
    )


AVERAGE_RANK_SQL = f"""
SELECT *, rank() OVER (ORDER BY logerror) + (count(*) OVER (PARTITION BY logerror) - 1) / 2 AS mid_rank
FROM ({SALES_SQL}) WHERE logerror IS NOT NULL
"""


def bin_target_by_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the estimate error into quartiles 1 to 4. A value on a boundary goes to the lower bin."""
    sales = load_sales(spark, data_dir)
    return QuantileClasses.fit(sales, "logerror").transform(sales, "error_quartile")


_ERROR_QUARTILE_SQL = "1" + "".join(
    f" + (logerror > quantile_cont(logerror, {p}) OVER ())::INT" for p in QUARTILES
)

BIN_TARGET_BY_QUARTILE_SQL = (
    f"SELECT *, {_ERROR_QUARTILE_SQL} AS error_quartile FROM ({SALES_SQL})"
)


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean area, lot size, tax value and pool rate per city and across all parcels."""
    properties = with_expressions(
        load_properties(spark, data_dir), {"has_pool": HAS_POOL_EXPR}
    )
    aliases = {
        AREA: "mean_area",
        LOT: "mean_lot",
        TAX_VALUE: "mean_value",
        "has_pool": "pool_rate",
    }
    return means_by_group(properties, "regionidcity", aliases).selectExpr(
        "IF(is_overall, 'overall', 'city') AS scope",
        "regionidcity",
        "n AS n_parcels",
        *aliases.values(),
    )


GROUP_MEANS_SQL = f"""
SELECT IF(grouping(regionidcity) = 1, 'overall', 'city') AS scope, regionidcity, count(*) AS n_parcels,
       avg({AREA}) AS mean_area, avg({LOT}) AS mean_lot, avg({TAX_VALUE}) AS mean_value, avg({HAS_POOL_EXPR}) AS pool_rate
FROM ({PROPERTIES_SQL}) GROUP BY ROLLUP (regionidcity) HAVING regionidcity IS NOT NULL OR grouping(regionidcity) = 1
"""


def crosstab_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate parcels by city and land use, including zero-count cells and row, column and grand totals."""
    return Crosstab(
        load_properties(spark, data_dir), "regionidcity", "propertylandusetypeid"
    ).with_margins()


def _dense_crosstab_sql(row: str, column: str) -> str:
    return f"""
    WITH pairs AS (SELECT {row}, {column} FROM properties_2017 WHERE {row} IS NOT NULL AND {column} IS NOT NULL),
    grid AS (SELECT {row}, unnest((SELECT list(DISTINCT {column}) FROM pairs)) AS {column} FROM pairs GROUP BY {row})
    SELECT {row}, {column}, count(pairs.{row}) AS n FROM grid LEFT JOIN pairs USING ({row}, {column}) GROUP BY ALL
    """


CROSSTAB_MARGINS_SQL = f"""
SELECT ['cell', 'row_total', 'column_total', 'grand_total'][1 + grouping(regionidcity, propertylandusetypeid)] AS kind,
       regionidcity, propertylandusetypeid, coalesce(sum(n), 0)::BIGINT AS n
FROM ({_dense_crosstab_sql("regionidcity", "propertylandusetypeid")}) GROUP BY CUBE (regionidcity, propertylandusetypeid)
"""


def expected_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed count and the expected count under independence for each zip code and heating type."""
    return Crosstab(
        load_properties(spark, data_dir), "regionidzip", "heatingorsystemtypeid"
    ).cells()


EXPECTED_FREQUENCIES_SQL = f"""
SELECT regionidzip, heatingorsystemtypeid, n AS observed,
       sum(n) OVER (PARTITION BY regionidzip) * sum(n) OVER (PARTITION BY heatingorsystemtypeid) / sum(n) OVER ()
       AS expected
FROM ({_dense_crosstab_sql("regionidzip", "heatingorsystemtypeid")})
"""


def wide_class_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot flag counts (with totals) and summary statistics into one column per estimate error quartile.

    Uses every booked sale with a matching parcel and a non-null error. A missing pool count or tax flag counts as 0.
    """
    measures = [AREA, TAX_VALUE]
    sales = materialize_sold_properties(
        spark, data_dir, ["poolcnt", "taxdelinquencyflag", *measures]
    )
    quartiles = QuantileClasses.fit(sales, "logerror")
    binned_df = quartiles.transform(
        with_expressions(sales, SALE_FLAGS), "error_quartile"
    )
    summary_df = class_summary_table(
        binned_df, list(SALE_FLAGS), measures, "error_quartile", quartiles.levels
    )
    return summary_df.toDF(
        "variable",
        "label",
        *[f"quartile_{level}" for level in quartiles.levels],
        "overall",
    )


def _class_row_sql(variable: str, label: str, agg_expr: str) -> str:
    predicates = {
        f"quartile_{level}": f"error_quartile = {level}" for level in (1, 2, 3, 4)
    } | {"overall": "true"}
    select_list = ", ".join(
        f"({agg_expr} FILTER ({predicate}))::DOUBLE AS {name}"
        for name, predicate in predicates.items()
    )
    return f"SELECT '{variable}' AS variable, '{label}' AS label, {select_list} FROM classed"


_FLAG_FIGURES_SQL = {
    "0": "count(nullif({}, 1))",
    "1": "count(nullif({}, 0))",
    "All": "count({})",
}
_MEASURE_FIGURES_SQL = {
    "count": "count({})",
    "mean": "avg({})",
    "std": "stddev_samp({})",
    "min": "min({})",
    **{f"{p:.0%}": f"quantile_cont({{}}, {p})" for p in QUARTILES},
    "max": "max({})",
}
_CLASS_ROWS_SQL = [
    _class_row_sql(variable, label, template.format(SALE_FLAGS.get(variable, variable)))
    for variable in [*SALE_FLAGS, AREA, TAX_VALUE]
    for label, template in (
        _FLAG_FIGURES_SQL if variable in SALE_FLAGS else _MEASURE_FIGURES_SQL
    ).items()
]

WIDE_CLASS_TABLES_SQL = f"""
WITH classed AS MATERIALIZED (
    SELECT *, {_ERROR_QUARTILE_SQL} AS error_quartile FROM ({SOLD_PROPERTIES_SQL}) WHERE logerror IS NOT NULL
)
{" UNION ALL ".join(_CLASS_ROWS_SQL)}
"""
