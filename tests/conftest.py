import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from siftframe.runtime.limits import MAX_BROADCAST_BYTES, MAX_SORT_ROWS
from siftframe.runtime.session import build_session
from tests.made_up_tables import make_edge_case_tables, write_tables
from tests.plan_log import plan_log_settings
from tests.running import Case, Runs

# Limits low enough that a few hundred rows exercise the large-table code paths: multi-pass counting and salted shuffles.
TIGHT_LIMITS = {
    MAX_SORT_ROWS.key: "8",
    MAX_BROADCAST_BYTES.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

CASES = ["given", "awkward", "awkward_at_tight_limits", "empty"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        **plan_log_settings(tmp_path_factory.mktemp("events")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def create_session_with_settings(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def tight_spark(spark) -> SparkSession:
    return create_session_with_settings(spark, TIGHT_LIMITS)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return write_tables(make_edge_case_tables(), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def runs(spark, awkward_dir, tmp_path_factory) -> Iterator[Runs]:
    tables = make_edge_case_tables()
    reversed_tables = {
        name: table.take(list(reversed(range(len(table)))))
        for name, table in tables.items()
    }
    empty_tables = {name: table.slice(0, 0) for name, table in tables.items()}
    sample_tables = {
        name: pq.read_table(
            Path(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet")
        )
        for name in tables
    }
    case_inputs = {
        # Split across several files, since some bugs only appear when partial results are merged.
        "given": (
            {},
            write_tables(sample_tables, tmp_path_factory.mktemp("given"), n_files=3),
        ),
        "awkward": ({}, awkward_dir),
        "awkward_at_tight_limits": (
            TIGHT_LIMITS,
            write_tables(reversed_tables, tmp_path_factory.mktemp("parts"), n_files=3),
        ),
        "empty": ({}, write_tables(empty_tables, tmp_path_factory.mktemp("empty"))),
    }
    with ThreadPoolExecutor(8) as pool:
        all_runs = Runs(pool)
        for name, (settings, data_dir) in case_inputs.items():
            all_runs.add_case(
                name,
                create_session_with_settings(spark, settings),
                data_dir,
                tmp_path_factory.mktemp(f"output_{name}"),
            )
        yield all_runs
        pool.shutdown(cancel_futures=True)


@pytest.fixture(params=CASES)
def case(request, runs) -> Case:
    """Return a test case with one set of source tables that any job can run against."""
    return runs.cases[request.param]
