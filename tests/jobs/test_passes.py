"""Tests for how many times jobs scan and shuffle large tables when no table is small enough to broadcast."""

import re

import pytest

from siftframe.plans import acquisition, exploration, preparation
from siftframe.streaming.sales import stream_county_error


@pytest.fixture
def count(runs):
    def count_operators(job, pattern: str) -> int:
        return sum(
            bool(re.search(pattern, operator))
            for operator in runs.cases["awkward_at_tight_limits"].steps(job)
        )

    return count_operators


def test_acquisition_joins_properties_once(count):
    assert (
        count(
            acquisition.acquire_properties,
            r"FileScan.*bedroomcnt.*properties_2017\.parquet",
        )
        == 1
    )


def test_latest_sale_join_skips_hot_key_detection(count):
    assert (
        count(
            acquisition.latest_sale_properties, r"FileScan.*predictions_2017\.parquet"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("job", "most"),
    [(preparation.split_features_target, 3), (preparation.prepare_shoppers, 6)],
)
def test_splits_are_read_from_one_materialized_copy(count, job, most):
    assert 0 < count(job, r"FileScan.*/shoppers\.parquet") <= most


def test_refresh_shuffles_once_per_batch_and_once_to_aggregate(count):
    assert (
        count(
            acquisition.refresh_acquired_sales, r"Exchange hashpartitioning\(parcelid"
        )
        == 3
    )


def test_bivariate_report_ranks_target_once(count):
    assert (
        count(exploration.bivariate_report, r"^Project.* / 2.0\)\) AS _target_rank")
        == 1
    )
    assert count(exploration.bivariate_report, r"^Window \[rank\(") == 2


def test_micro_batch_joins_reuse_bucketed_parcels(count):
    assert count(stream_county_error, r"FileScan.*properties_2017\.parquet") == 1
    assert count(stream_county_error, r"FileScan.*fips.*Bucketed: true") == 3
