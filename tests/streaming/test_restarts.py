"""Tests that no rows are lost or duplicated when a stream fails between writing and committing a micro-batch."""

from pathlib import Path

import pytest

from siftframe.sources.keyed_table import MergeOnReadTable
from siftframe.streaming.gaps import stream_missing_by_column
from siftframe.streaming.sales import (
    STREAM_COUNTY_ERROR_SQL,
    STREAM_LATEST_SALE_SQL,
    stream_county_error,
    stream_flag_outliers,
    stream_latest_sale,
)
from siftframe.streaming.segments import stream_assign_segments
from siftframe.streaming.sinks import ROCKSDB_STATE_SETTINGS
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples


def list_commit_files(output_dir: Path) -> list[list[Path]]:
    return [
        sorted(commits_dir.glob("[0-9]*"))
        for commits_dir in output_dir.rglob("commits")
    ]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (stream_latest_sale, STREAM_LATEST_SALE_SQL),
        (stream_county_error, STREAM_COUNTY_ERROR_SQL),
    ],
    ids=["without state", "with state"],
)
def test_recovers_from_crash_after_upsert(
    job, statement, spark, awkward_dir, tmp_path, monkeypatch
):
    original_upsert = MergeOnReadTable.upsert

    def upsert_then_crash(table, batch_df, batch_id):
        applied = original_upsert(table, batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("a crash made up for the test")
        return applied

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made up for the test"
    ):
        patch.setattr(MergeOnReadTable, "upsert", upsert_then_crash)
        job(spark, awkward_dir, tmp_path)
    assert [len(commits) for commits in list_commit_files(tmp_path)] == [1]

    resumed_df = job(spark, awkward_dir, tmp_path)
    assert_matches_sql(resumed_df.toArrow(), resumed_df.dtypes, statement, awkward_dir)
    assert [len(commits) for commits in list_commit_files(tmp_path)] == [3]
    assert not spark.streams.active
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_SETTINGS)


@pytest.mark.parametrize(
    "job", [stream_flag_outliers, stream_missing_by_column, stream_assign_segments]
)
def test_reprocessing_uncommitted_batch_is_idempotent(
    job, spark, awkward_dir, tmp_path
):
    expected = to_tuples(job(spark, awkward_dir, tmp_path))
    for *_, last_commit in list_commit_files(tmp_path):
        assert last_commit.name == "2"
        for commit_file in last_commit.parent.glob("*2*"):
            commit_file.unlink()
    assert_same_rows(job(spark, awkward_dir, tmp_path), expected)
    assert all(len(commits) == 3 for commits in list_commit_files(tmp_path))
