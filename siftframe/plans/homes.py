"""Clean the wide property table, keeping only complete rows for single-unit homes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from siftframe.functions import sql
from siftframe.functions.columns import require_columns
from siftframe.operators.cleaning import (
    find_dense_columns,
    empty_text_to_null,
    is_dense_row,
    nan_to_null,
    to_presence_flags,
    materialize_with_dense_columns,
)
from siftframe.operators.filters import drop_incomplete_rows
from siftframe.operators.reshaping import aggregate, project
from siftframe.operators.stages import Stage, apply_stages, audit_stages
from siftframe.plans.acquisition import (
    COORDINATES,
    IS_LOCATED_SQL,
    JOINED_SOURCES_SQL,
    LATEST_SALE_PROPERTIES_SQL,
    LOOKUP_IDS,
    SOURCE_TABLES,
    assemble_properties,
    join_sources,
    get_last_sales_in_year,
    load_wide_properties,
    get_properties_cache,
)
from siftframe.plans.inputs import (
    AREA,
    PROPERTIES,
    PROPERTIES_SQL,
    SALE_KEY,
    SALES,
    TAX_VALUE,
    load_properties,
)
from siftframe.runtime.workspace import materialize, resolve_output_path
from siftframe.sources import schemas
from siftframe.sources.catalog import load_tables
from siftframe.sources.versions import publish

# Land-use codes for single-unit dwellings.
SINGLE_UNIT_LAND_USES = (261, 262, 263, 264, 266, 268, 273, 276, 279)

# County names by FIPS code, and the default for unmapped codes.
COUNTIES = {6037: "Los_Angeles", 6059: "Orange"}
OTHER_COUNTY = "Ventura"

# Identifiers and redundant columns.
UNNEEDED_COLUMNS = (
    "id",
    "calculatedbathnbr",
    "finishedsquarefeet12",
    "fullbathcnt",
    "heatingorsystemtypeid",
    "propertycountylandusecode",
    "propertylandusetypeid",
    "propertyzoningdesc",
    "censustractandblock",
    "propertylandusedesc",
)

# Fill values for nulls: one unit, no heating, and a typical lot size and building quality.
FILLS = {
    "unitcnt": 1,
    "heatingorsystemdesc": "None",
    "lotsizesquarefeet": 7313,
    "buildingqualitytypeid": 6,
}

FILTER_COLUMNS = (
    "propertylandusetypeid",
    "bedroomcnt",
    "bathroomcnt",
    "unitcnt",
    AREA,
    TAX_VALUE,
)

# The cleaned schema depends on the data. Downstream jobs see these columns, with nulls for any that were dropped.
HOME_COLUMNS = (
    "parcelid",
    "logerror",
    "transactiondate",
    "latitude",
    "longitude",
    "fips",
    "regionidzip",
    "regionidcity",
    "bedroomcnt",
    "bathroomcnt",
    "roomcnt",
    "unitcnt",
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "buildingqualitytypeid",
    "yearbuilt",
    "taxvaluedollarcnt",
    "structuretaxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxamount",
    "assessmentyear",
    "heatingorsystemdesc",
    "county",
)


@dataclass(frozen=True)
class CleaningRules:
    """Rules for filtering and then cleaning the homes. The input must represent all missing values as null."""

    land_uses: Sequence[int] = SINGLE_UNIT_LAND_USES
    min_area: float = 350
    max_area: float | None = None
    max_value: float = 5_000_000
    column_share: float = 0.5
    row_share: float = 0.7
    counties: Mapping[int, str] = field(default_factory=COUNTIES.copy)
    other_county: str = OTHER_COUNTY
    unneeded: Sequence[str] = UNNEEDED_COLUMNS
    fills: Mapping[str, str | float] = field(default_factory=FILLS.copy)

    def selection(self, properties: DataFrame) -> list[Stage]:
        """Return the stages that filter to livable single-unit homes. A null unit count is treated as one."""
        require_columns(properties, FILTER_COLUMNS, "The property table")
        columns = {column: sql.name(column) for column in properties.columns}
        livable_conditions = [
            "bedroomcnt > 0",
            "bathroomcnt > 0",
            f"{AREA} > {self.min_area}",
            "coalesce(unitcnt, 1) <= 1",
        ]
        return [
            Stage(
                "single_use",
                columns,
                f"propertylandusetypeid IN ({', '.join(map(str, self.land_uses))})",
            ),
            Stage("livable", columns, sql.all_of(livable_conditions)),
        ]

    def repairs(self, filtered_df: DataFrame, surviving: Sequence[str]) -> list[Stage]:
        """Return the stages that drop sparse data, add the county, fill nulls, and drop outliers and incomplete rows.

        ``surviving`` lists the columns that meet the non-null threshold among the filtered rows.
        """
        dense_exprs = {column: sql.name(column) for column in surviving}
        filled_exprs = {
            column: (
                f"coalesce({expr}, {sql.constant(self.fills[column])})"
                if column in self.fills
                else expr
            )
            for column, expr in dense_exprs.items()
            if column not in self.unneeded
        }
        filled_exprs["county"] = sql.map_codes(
            dense_exprs.get("fips", "NULL"), self.counties, self.other_county
        )
        caps = {TAX_VALUE: self.max_value, AREA: self.max_area}
        cap_conditions = [
            f"{filled_exprs.get(column, 'NULL')} < {cap}"
            for column, cap in caps.items()
            if cap is not None
        ]
        return [
            Stage(
                "dense",
                dense_exprs,
                is_dense_row(filtered_df, surviving, self.row_share),
            ),
            Stage("filled", filled_exprs),
            Stage("capped", filled_exprs, sql.all_of(cap_conditions)),
            Stage(
                "complete",
                filled_exprs,
                sql.all_of([f"{expr} IS NOT NULL" for expr in filled_exprs.values()]),
            ),
        ]


def clean_homes(wide_df: DataFrame, rules: CleaningRules | None = None) -> DataFrame:
    """Return the cleaned table, with only the retained columns. The input is scanned once."""
    homes, _ = fit_cleaning(wide_df, rules or CleaningRules())
    return homes


def fit_cleaning(
    wide_df: DataFrame, rules: CleaningRules
) -> tuple[DataFrame, list[str]]:
    """Return the cleaned table and the only fitted state: the columns that meet the non-null threshold."""
    properties = empty_text_to_null(nan_to_null(wide_df))
    filtered_df = apply_stages(properties, rules.selection(properties))
    materialized_df, surviving = materialize_with_dense_columns(
        filtered_df, rules.column_share
    )
    return (
        apply_stages(materialized_df, rules.repairs(materialized_df, surviving)),
        surviving,
    )


def get_key_columns(homes: DataFrame) -> list[str] | None:
    """Return the key columns of the cleaned table, or None if cleaning dropped any of them."""
    return SALE_KEY if set(SALE_KEY) <= set(homes.columns) else None


def select_or_null(
    homes: DataFrame, columns: Sequence[str] = HOME_COLUMNS
) -> DataFrame:
    """Select ``columns`` from the cleaned table, substituting typed nulls for any that cleaning dropped."""

    def column_expr(column: str) -> str:
        if column in homes.columns:
            return sql.name(column)
        return (
            f"CAST(NULL AS {schemas.WIDE_PROPERTIES[column].dataType.simpleString()})"
        )

    return project(homes, {column: column_expr(column) for column in columns})


def _mask_unused_values(properties: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Reduce columns to presence flags, except those in ``wanted`` and those whose values the rules use.

    Cleaning only needs to know where the other columns are null, so their values need not be shuffled or stored.
    """
    required_columns = ["parcelid", "fips", *LOOKUP_IDS, *FILTER_COLUMNS, *FILLS]
    return to_presence_flags(
        empty_text_to_null(properties), [*required_columns, *wanted]
    )


def _load_masked_sources(
    spark: SparkSession, data_dir: str, wanted: Sequence[str]
) -> dict[str, DataFrame]:
    tables = load_tables(spark, data_dir, SOURCE_TABLES)
    return {**tables, PROPERTIES: _mask_unused_values(tables[PROPERTIES], wanted)}


def load_homes(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Build ``columns`` of the cleaned table directly from the sources, and materialize them for multi-pass jobs."""
    homes = clean_homes(
        assemble_properties(_load_masked_sources(spark, data_dir, columns))
    )
    return materialize(select_or_null(homes, columns))


def clean_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    refresh: bool = False,
    column_share: float = CleaningRules.column_share,
    row_share: float = CleaningRules.row_share,
) -> DataFrame:
    """Clean the cached wide table, and save the complete rows for single-unit homes as ``homes``.

    A complete CSV cache under ``output_dir`` is reused unless ``refresh`` is set. A missing or partial one is built
    first. Columns with a non-null fraction below ``column_share`` are dropped, then rows below ``row_share``.
    """
    wide_df = load_wide_properties(
        spark, data_dir, get_properties_cache(spark, output_dir), cached=not refresh
    )
    homes = clean_homes(
        wide_df, CleaningRules(column_share=column_share, row_share=row_share)
    )
    published = publish(
        spark,
        resolve_output_path(spark, output_dir, "clean_properties"),
        {"homes": homes},
    )
    return select_or_null(published["homes"])


def _count_true_sql(conditions: Sequence[str]) -> str:
    return f"list_sum([{', '.join(f'({condition})::INT' for condition in conditions)}])"


_COLUMNS = schemas.WIDE_PROPERTIES.names
_NEEDED = [name for name in _COLUMNS if name not in UNNEEDED_COLUMNS]
_TEXTS = [
    name
    for name in _COLUMNS
    if schemas.WIDE_PROPERTIES[name].dataType == schemas.STRING
]
_IS_LIVABLE_SQL = (
    f"bedroomcnt > 0 AND bathroomcnt > 0 AND {AREA} > 350 AND (unitcnt > 1) IS NOT TRUE"
)


def _stages_sql(source: str, cap_condition: str = f"{TAX_VALUE} < 5000000") -> str:
    """Build one CTE per stage. SQL cannot drop columns based on data, so has_<column> flags the retained ones."""
    empty_to_null = ", ".join(f"nullif({name}, '') AS {name}" for name in _TEXTS)
    density_flags = ", ".join(
        f"count({name}) OVER () >= needed AS has_{name}" for name in _COLUMNS
    )
    dense_exprs = ", ".join(
        f"IF(has_{name}, {name}, NULL) AS {name}" for name in _COLUMNS
    )
    filled_exprs = ", ".join(
        f"IF(has_{name}, coalesce({name}, {fill!r}), NULL) AS {name}"
        for name, fill in FILLS.items()
    )
    return f"""
    WITH joined AS (SELECT * REPLACE ({empty_to_null}) FROM ({source})),
    located AS (FROM joined WHERE {IS_LOCATED_SQL}),
    single_use AS (FROM located WHERE propertylandusetypeid IN {SINGLE_UNIT_LAND_USES}),
    livable AS (FROM single_use WHERE {_IS_LIVABLE_SQL}),
    judged AS (SELECT *, round_even(count(*) OVER () / 2, 0) AS needed, {density_flags} FROM livable),
    dense AS (
        SELECT * REPLACE ({dense_exprs}) FROM judged
        WHERE {_count_true_sql([f"has_{name} AND {name} IS NOT NULL" for name in _COLUMNS])}
              >= round_even(0.7::DOUBLE * {_count_true_sql([f"has_{name}" for name in _COLUMNS])}, 0)
    ),
    filled AS (SELECT * REPLACE ({filled_exprs}), coalesce(MAP {COUNTIES}[fips], '{OTHER_COUNTY}') AS county FROM dense),
    capped AS (FROM filled WHERE {cap_condition}),
    complete AS (FROM capped WHERE {_count_true_sql([f"has_{name} AND {name} IS NULL" for name in _NEEDED])} = 0)
    """


_STAGES_SQL = _stages_sql(JOINED_SOURCES_SQL)

CLEAN_PROPERTIES_SQL = f"{_STAGES_SQL} SELECT {', '.join(HOME_COLUMNS)} FROM complete"


def clean_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned homes under 8,000 square feet, deduplicated to each home's latest sale of 2017."""
    tables = load_tables(spark, data_dir, SOURCE_TABLES)
    latest_df = assemble_properties(tables, get_last_sales_in_year(tables[SALES], 2017))
    return select_or_null(clean_homes(latest_df, CleaningRules(max_area=8000)))


CLEAN_LATEST_SALES_SQL = f"""
{_stages_sql(LATEST_SALE_PROPERTIES_SQL, f"{TAX_VALUE} < 5000000 AND {AREA} < 8000")}
SELECT {", ".join(HOME_COLUMNS)} FROM complete
"""


def single_unit_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all single-unit homes with coordinates, sold or not: the population that the cleaned sales represent."""
    located_df = nan_to_null(
        drop_incomplete_rows(load_properties(spark, data_dir), COORDINATES)
    )
    return apply_stages(located_df, CleaningRules().selection(located_df)).select(
        "parcelid", *COORDINATES, *FILTER_COLUMNS
    )


SINGLE_UNIT_PARCELS_SQL = f"""
SELECT {", ".join(["parcelid", *COORDINATES, *FILTER_COLUMNS])} FROM ({PROPERTIES_SQL})
WHERE {IS_LOCATED_SQL} AND propertylandusetypeid IN {SINGLE_UNIT_LAND_USES} AND {_IS_LIVABLE_SQL}
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, parcels, columns and missing cells remaining after each acquisition and cleaning stage."""
    rules = CleaningRules()
    joined = materialize(
        empty_text_to_null(
            join_sources(_load_masked_sources(spark, data_dir, wanted=[]))
        )
    )
    columns = {column: sql.name(column) for column in joined.columns}
    stages = [
        Stage("joined", columns),
        Stage("located", columns, sql.all_not_missing(joined, COORDINATES)),
        *rules.selection(joined),
    ]
    stages += rules.repairs(
        joined, find_dense_columns(apply_stages(joined, stages), rules.column_share)
    )
    return audit_stages(joined, stages, "parcelid").withColumnRenamed(
        "n_entities", "n_parcels"
    )


def _funnel_row_sql(stage_no: int, stage: str) -> str:
    if stage_no <= 4:
        n_columns_sql = str(len(_COLUMNS))
        null_conditions = [f"{name} IS NULL" for name in _COLUMNS]
    else:
        names, n_added = (_COLUMNS, 0) if stage == "dense" else (_NEEDED, 1)
        n_retained_sql = f"(SELECT max({_count_true_sql([f'has_{name}' for name in names])}) FROM judged)"
        n_columns_sql = f"coalesce({n_retained_sql}, {len(names)}) + {n_added}"
        null_conditions = [f"has_{name} AND {name} IS NULL" for name in names]
    return f"""
    SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT parcelid) AS n_parcels,
           ({n_columns_sql})::INT AS n_columns, coalesce(sum({_count_true_sql(null_conditions)}), 0)::BIGINT AS n_missing_cells
    FROM {stage}
    """


_STAGE_NAMES = (
    "joined",
    "located",
    "single_use",
    "livable",
    "dense",
    "filled",
    "capped",
    "complete",
)

CLEANING_FUNNEL_SQL = _STAGES_SQL + "UNION ALL".join(
    _funnel_row_sql(*stage) for stage in enumerate(_STAGE_NAMES, 1)
)


def county_error_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    refresh: bool = False,
) -> DataFrame:
    """Compute the number of cleaned sales and their mean estimate error per county, end to end from the sources.

    Builds, caches, reloads, cleans and aggregates the wide table. A rerun with the same ``output_dir`` reuses a
    complete cache unless ``refresh`` is set.
    """
    wide_df = load_wide_properties(
        spark, data_dir, get_properties_cache(spark, output_dir), cached=not refresh
    )
    columns = ["county", "parcelid", "logerror"]
    homes = select_or_null(clean_homes(_mask_unused_values(wide_df, columns)), columns)
    agg_exprs = {
        "n_rows": "count(*)",
        "n_parcels": "count(DISTINCT parcelid)",
        "mean_logerror": "avg(logerror)",
    }
    return aggregate(homes, ["county"], agg_exprs)


COUNTY_ERROR_SUMMARY_SQL = f"""
SELECT county, count(*) AS n_rows, count(DISTINCT parcelid) AS n_parcels, avg(logerror) AS mean_logerror
FROM ({CLEAN_PROPERTIES_SQL}) GROUP BY county
"""
