"""Process a stream of sales that may contain late and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siftframe.functions import sql
from siftframe.operators.cleaning import nan_to_null
from siftframe.operators.filters import drop_incomplete_rows
from siftframe.operators.grouping import last_row_per_key
from siftframe.operators.outliers import compute_fences
from siftframe.operators.reshaping import aggregate, with_expressions
from siftframe.plans.inputs import (
    HISTORY_END_DATE,
    SALES,
    SALES_SQL,
    load_properties,
    load_sales,
)
from siftframe.runtime.workspace import materialize_bucketed, resolve_output_path
from siftframe.sources.keyed_table import MergeOnReadTable
from siftframe.sources.versions import VersionedFolder, publish, read_published
from siftframe.streaming.replay import replay_table
from siftframe.streaming.sinks import (
    append_to_table,
    await_queries,
    state_on_disk,
    upsert_stream,
)

ERROR_SUMS = {
    "n_sales": "count(*)",
    "error_sum": "sum(logerror)",
    "abs_error_sum": "sum(abs(logerror))",
}


def get_latest_sales_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Return the table holding each parcel's latest sale and its number of sale records."""

    def merge(rows: DataFrame) -> DataFrame:
        return last_row_per_key(
            rows,
            ["parcelid"],
            ["transactiondate", "logerror"],
            {"n_bookings": "sum(n_bookings)"},
        )

    schema = "parcelid BIGINT, transactiondate DATE, logerror DOUBLE, n_bookings BIGINT"
    return MergeOnReadTable(spark, f"{folder}/table", schema, merge)


def track_latest_sales(
    sales_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert sales into :func:`get_latest_sales_table`. Max and sum are order-independent, so the query is stateless."""
    table = get_latest_sales_table(sales_df.sparkSession, folder)
    return upsert_stream(
        sales_df,
        table,
        f"{folder}/progress",
        lambda batch_df: with_expressions(batch_df, {"n_bookings": "1L"}),
        interval,
    )


def stream_latest_sale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest sale per parcel; a late-arriving older sale never overwrites a newer one."""
    folder = resolve_output_path(spark, output_dir, "latest_sales")
    await_queries(
        track_latest_sales(replay_table(spark, data_dir, SALES, folder), folder)
    )
    return get_latest_sales_table(spark, folder).read()


STREAM_LATEST_SALE_SQL = f"""
SELECT parcelid, transactiondate, logerror, count(*) OVER (PARTITION BY parcelid) AS n_bookings FROM ({SALES_SQL})
QUALIFY row_number() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC NULLS LAST, logerror DESC NULLS LAST) = 1
"""


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires the 'update' output mode.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state holds every distinct row.
    ``dropDuplicates`` would send all copies of a row to one task; an aggregation combines them before the shuffle.
    """
    timestamped_df = rows.selectExpr("*", "current_timestamp() AS _batch_time")
    flagged_df = aggregate(
        timestamped_df, rows.columns, {"_is_new": "min(_batch_time) = max(_batch_time)"}
    )
    return flagged_df.filter("_is_new").drop("_is_new")


def get_county_errors_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Return the table holding sale counts and error sums per county and month."""

    def merge(rows: DataFrame) -> DataFrame:
        return aggregate(
            rows,
            ["fips", "sale_month"],
            {column: f"sum({column})" for column in ERROR_SUMS},
        )

    schema = "fips INT, sale_month DATE, n_sales BIGINT, error_sum DOUBLE, abs_error_sum DOUBLE"
    return MergeOnReadTable(spark, f"{folder}/table", schema, merge)


def track_county_errors(
    sales_df: DataFrame, properties: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate sales and upsert their error sums into :func:`get_county_errors_table`.

    Each batch is pre-aggregated by parcel and month so that a parcel with very many sales does not skew the join.
    The parcel-to-county lookup is materialized once as a bucketed table, so it is not shuffled for each batch.
    """
    spark = sales_df.sparkSession
    deduplicated_df = deduplicate_stream(drop_incomplete_rows(sales_df))
    counties_df = materialize_bucketed(
        properties.select("parcelid", "fips"), "parcelid"
    )

    def aggregate_by_parcel_month(batch_df: DataFrame) -> DataFrame:
        with_month_df = with_expressions(
            batch_df, {"sale_month": "trunc(transactiondate, 'MONTH')"}
        )
        return aggregate(with_month_df, ["parcelid", "sale_month"], ERROR_SUMS)

    def join_counties(sums_df: DataFrame) -> DataFrame:
        return sums_df.join(counties_df, "parcelid")

    table = get_county_errors_table(spark, folder)
    with state_on_disk(spark):
        return upsert_stream(
            deduplicated_df,
            table,
            f"{folder}/progress",
            join_counties,
            interval,
            condense=aggregate_by_parcel_month,
        )


def stream_county_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the mean estimate error per county and month over the sales stream, ignoring duplicate records."""
    folder = resolve_output_path(spark, output_dir, "county_errors")
    await_queries(
        track_county_errors(
            replay_table(spark, data_dir, SALES, folder),
            load_properties(spark, data_dir),
            folder,
        )
    )
    mean_exprs = [
        "error_sum / n_sales AS mean_logerror",
        "abs_error_sum / n_sales AS mean_abs_logerror",
    ]
    return (
        get_county_errors_table(spark, folder)
        .read()
        .selectExpr("fips", "sale_month", "n_sales", *mean_exprs)
    )


STREAM_COUNTY_ERROR_SQL = f"""
SELECT fips, date_trunc('month', transactiondate)::DATE AS sale_month, count(*) AS n_sales,
       avg(logerror) AS mean_logerror, avg(abs(logerror)) AS mean_abs_logerror
FROM (SELECT DISTINCT * FROM ({SALES_SQL})) JOIN properties_2017 USING (parcelid)
WHERE logerror IS NOT NULL AND transactiondate IS NOT NULL GROUP BY fips, sale_month
"""


def quarantine_outlier_sales(
    sales_df: DataFrame,
    lower: float | None,
    upper: float | None,
    folder: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append sales whose error lies strictly between the fences to ``accepted``, and the rest to ``quarantine``.

    Adds a ``verdict`` column: 'ok', 'low', 'high' or 'missing'. A fence of None leaves that side unbounded.
    """
    verdict_expr = (
        f"CASE WHEN logerror IS NULL THEN 'missing' WHEN logerror <= {sql.double(lower)} THEN 'low'"
        f" WHEN logerror >= {sql.double(upper)} THEN 'high' ELSE 'ok' END"
    )
    classified_df = with_expressions(nan_to_null(sales_df), {"verdict": verdict_expr})
    return [
        append_to_table(
            classified_df.filter("verdict = 'ok'"), folder, "accepted", interval
        ),
        append_to_table(
            classified_df.filter("verdict != 'ok'"), folder, "quarantine", interval
        ),
    ]


def stream_flag_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag outliers in the sales stream, using fences computed once from historical sales and saved for later runs."""
    folder = resolve_output_path(spark, output_dir, "screened_sales")
    if not VersionedFolder(spark, f"{folder}/history").exists():
        history_df = load_sales(spark, data_dir).filter(
            f"transactiondate < DATE '{HISTORY_END_DATE}'"
        )
        publish(
            spark,
            f"{folder}/history",
            {"fences": compute_fences(history_df, ["logerror"])},
        )
    fences = read_published(spark, f"{folder}/history", ["fences"])["fences"].first()

    sales_df = replay_table(spark, data_dir, SALES, folder)
    await_queries(
        *quarantine_outlier_sales(
            sales_df, fences.lower_fence, fences.upper_fence, folder
        )
    )
    reader = spark.read.schema(f"{sales_df.schema.toDDL()}, verdict STRING")
    return reader.parquet(f"{folder}/accepted").unionByName(
        reader.parquet(f"{folder}/quarantine")
    )


STREAM_FLAG_OUTLIERS_SQL = f"""
SELECT parcelid, logerror, transactiondate,
       CASE WHEN logerror IS NULL THEN 'missing' WHEN logerror <= q[1] - 1.5 * (q[2] - q[1]) THEN 'low'
            WHEN logerror >= q[2] + 1.5 * (q[2] - q[1]) THEN 'high' ELSE 'ok' END AS verdict
FROM (
    SELECT *, quantile_cont(logerror, [0.25, 0.75]) FILTER (transactiondate < DATE '{HISTORY_END_DATE}') OVER () AS q
    FROM ({SALES_SQL})
)
"""
