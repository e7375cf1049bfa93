"""Jobs that are run again on the same output folder after their source table has gained a file."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from siftframe.plans.acquisition import (
    REFRESH_ACQUIRED_SALES_SQL,
    refresh_acquired_sales,
)
from siftframe.plans.inputs import PROPERTIES, SALES, SALES_SQL, SHOPPERS
from siftframe.runtime.limits import MAX_BATCH_BYTES
from siftframe.streaming import gaps, sales, segments
from siftframe.streaming.replay import ChangedSourceError, replay_table
from siftframe.streaming.sinks import append_to_table, await_queries
from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.conftest import create_session_with_settings

# Each job's growing table, and SQL for those of its columns that do not depend on what the first run saw.
JOBS = {
    sales.stream_latest_sale: (SALES, sales.STREAM_LATEST_SALE_SQL),
    sales.stream_county_error: (SALES, sales.STREAM_COUNTY_ERROR_SQL),
    sales.stream_flag_outliers: (SALES, SALES_SQL),
    gaps.stream_missing_by_column: (PROPERTIES, gaps.STREAM_MISSING_BY_COLUMN_SQL),
    segments.stream_assign_segments: (
        SHOPPERS,
        "SELECT customer_id, age, annual_income FROM shoppers",
    ),
    refresh_acquired_sales: (
        SALES,
        f"SELECT * EXCLUDE (outcome) FROM ({REFRESH_ACQUIRED_SALES_SQL})",
    ),
}


def write_part_files(
    source_dir: Path, data_dir: Path, name: str, n_pieces: int, wanted: range
) -> list[Path]:
    table = pq.read_table(source_dir / f"{name}.parquet")
    folder = data_dir / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    for piece in wanted:
        pq.write_table(
            table.take(list(range(piece, len(table), n_pieces))),
            folder / f"part-{piece}.parquet",
        )
    return [folder / f"part-{piece}.parquet" for piece in wanted]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_row_counts_once_however_many_files_there_were(
    job, spark, awkward_dir, tmp_path
):
    name, statement = JOBS[job]

    def grow_from(n_files: int) -> None:
        data_dir = tmp_path / f"data{n_files}"
        output_dir = tmp_path / f"output{n_files}"
        shutil.copytree(
            awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{name}.parquet")
        )
        write_part_files(awkward_dir, data_dir, name, n_files + 1, range(n_files))
        session = create_session_with_settings(spark, {})
        job(session, data_dir, output_dir)

        (late,) = write_part_files(
            awkward_dir, data_dir, name, n_files + 1, range(n_files, n_files + 1)
        )
        os.utime(late, (1e9, 1e9))
        with connect_duckdb(data_dir) as connection:
            result = job(session, data_dir, output_dir).select(
                connection.sql(statement).columns
            )
        assert_matches_sql(result.toArrow(), result.dtypes, statement, data_dir)

    with ThreadPoolExecutor() as pool:
        list(pool.map(grow_from, [1, 2, 3]))


@pytest.mark.parametrize("n_files", [1, 3])
def test_a_changed_file_is_an_error(spark, awkward_dir, tmp_path, n_files):
    write_part_files(awkward_dir, tmp_path, SALES, n_files, range(n_files))
    for _ in range(2):
        replay_table(spark, tmp_path, SALES, f"{tmp_path}/output")
    write_part_files(awkward_dir, tmp_path, SALES, 7, range(1))
    with pytest.raises(ChangedSourceError, match="part-0.parquet"):
        replay_table(spark, tmp_path, SALES, f"{tmp_path}/output")


def test_a_copied_table_keeps_its_partition_column(spark, tmp_path):
    rows = spark.range(4, numPartitions=1).selectExpr("id", "id % 2 AS part")
    rows.write.parquet(f"{tmp_path}/things.parquet", partitionBy="part")
    await_queries(
        append_to_table(
            replay_table(spark, tmp_path, "things", f"{tmp_path}/out"),
            f"{tmp_path}/out",
            "rows",
        )
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/rows"), rows)


def test_a_batch_stays_within_its_bytes_however_large_the_table(
    spark, awkward_dir, tmp_path
):
    sizes = [
        path.stat().st_size
        for path in write_part_files(awkward_dir, tmp_path, SHOPPERS, 12, range(12))
    ]
    assert 2 * max(sizes) < 3 * min(sizes)
    limited = create_session_with_settings(
        spark, {MAX_BATCH_BYTES.key: str(2 * max(sizes))}
    )
    query = append_to_table(
        replay_table(limited, tmp_path, SHOPPERS, f"{tmp_path}/out"),
        f"{tmp_path}/out",
        "rows",
    )
    await_queries(query)
    assert len(query.recentProgress) == 6
