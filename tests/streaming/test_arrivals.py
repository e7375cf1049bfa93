"""Tests for streaming queries whose source directory receives new files between runs."""

import datetime

from siftframe.sources.schemas import SALES
from siftframe.streaming.sales import (
    get_county_errors_table,
    get_latest_sales_table,
    track_county_errors,
    track_latest_sales,
)
from siftframe.streaming.sinks import await_queries
from tests.comparing import assert_same_rows, make_df

MARCH = datetime.date(2017, 3, 1)
JUNE = datetime.date(2017, 6, 1)


def test_handles_late_and_duplicate_sales_across_runs(spark, tmp_path):
    input_dir, latest_dir, errors_dir = (
        str(tmp_path / name) for name in ("inbox", "latest", "errors")
    )
    parcels_df = spark.range(1, 2).selectExpr("id AS parcelid", "6037 AS fips")

    def append_and_process(*sales: tuple) -> None:
        make_df(spark, **dict(zip(SALES.names, zip(*sales)))).write.mode(
            "append"
        ).parquet(input_dir)
        stream_df = spark.readStream.schema(SALES).parquet(input_dir)
        await_queries(
            track_latest_sales(stream_df, latest_dir),
            track_county_errors(stream_df, parcels_df, errors_dir),
        )

    append_and_process((1, 0.0, JUNE), (1, 0.0, JUNE))
    append_and_process((1, -0.0, JUNE))
    append_and_process((1, -0.5, MARCH), (1, 0.0, JUNE), (2, 0.1, None))

    assert_same_rows(
        get_latest_sales_table(spark, latest_dir).read(),
        [(1, JUNE, 0.0, 5), (2, None, 0.1, 1)],
    )
    expected_totals = [(6037, JUNE, 1, 0.0, 0.0), (6037, MARCH, 1, -0.5, 0.5)]
    assert_same_rows(get_county_errors_table(spark, errors_dir).read(), expected_totals)
