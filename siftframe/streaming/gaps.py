"""Monitor missing values in a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siftframe.functions import sql
from siftframe.operators.profiling import missing_by_column
from siftframe.plans.inputs import PROPERTIES
from siftframe.plans.profiles import COLUMN_OVERVIEW_SQL
from siftframe.runtime.workspace import resolve_output_path
from siftframe.sources.versions import VersionedFolder, read_published
from siftframe.streaming.replay import replay_table
from siftframe.streaming.sinks import await_queries, build_stream_writer


def monitor_missing_values(
    rows: DataFrame,
    folder: str,
    min_non_null_fraction: float = 0.5,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish cumulative missing-value counts per column as ``missing`` under ``folder/reports`` after every batch.

    ``too_sparse`` flags the columns that cleaning would drop. The streaming state is a single row of counters.
    """
    reports_folder = VersionedFolder(rows.sparkSession, f"{folder}/reports")
    too_sparse_expr = (
        f"n_present < rint({sql.double(min_non_null_fraction)} * n_rows) AS too_sparse"
    )
    report_df = missing_by_column(rows).filter("n_rows > 0")
    report_df = report_df.selectExpr(
        "column_name", "n_rows", "n_missing", "fraction_missing", too_sparse_expr
    )

    def publish_report(cumulative_df: DataFrame, _: int) -> None:
        reports_folder.add_tables({"missing": cumulative_df})

    return (
        build_stream_writer(report_df, f"{folder}/progress", interval)
        .outputMode("complete")
        .foreachBatch(publish_report)
        .start()
    )


def stream_missing_by_column(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing values in the property stream and flag the columns that cleaning would drop."""
    folder = resolve_output_path(spark, output_dir, "property_gaps")
    await_queries(
        monitor_missing_values(
            replay_table(spark, data_dir, PROPERTIES, folder), folder
        )
    )
    return read_published(spark, f"{folder}/reports", ["missing"])["missing"]


STREAM_MISSING_BY_COLUMN_SQL = f"""
SELECT column_name, n_rows, n_missing, fraction_missing, n_present < round_even(n_rows / 2, 0) AS too_sparse
FROM ({COLUMN_OVERVIEW_SQL}) WHERE n_rows > 0
"""
