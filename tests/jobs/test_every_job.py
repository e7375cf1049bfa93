"""Tests for invariants shared by all jobs, and comparisons of each job with its reference SQL."""

import inspect
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from siftframe.jobs import discover_jobs
from siftframe.sources.versions import publish
from tests.comparing import assert_matches_sql
from tests.plan_log import get_recorded_operators, recording

JOBS = discover_jobs()
REFERENCE_QUERIES = {
    name: getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None)
    for name, job in JOBS.items()
}

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|partial_percentile\("
)


@pytest.fixture(scope="module", autouse=True)
def start_selected_jobs(request, runs) -> None:
    for item in request.session.items:
        if item.module is request.module and hasattr(item, "callspec"):
            runs.start(JOBS[item.callspec.params["name"]])


@pytest.mark.parametrize(
    "name", [name for name, query in REFERENCE_QUERIES.items() if query]
)
def test_job_matches_reference_sql(name, case):
    result = case.result(JOBS[name])
    assert_matches_sql(
        result.table, result.dtypes, REFERENCE_QUERIES[name], case.data_dir
    )


@pytest.mark.parametrize("name", JOBS)
def test_output_has_stable_schema_and_no_nans(name, runs):
    results = [case.result(JOBS[name]) for case in runs.cases.values()]
    for result in results:
        assert result.dtypes == results[0].dtypes
        double_columns = [
            column for column in result.table.columns if column.type == pa.float64()
        ]
        assert not any(pc.any(pc.is_nan(column)).as_py() for column in double_columns)


@pytest.mark.parametrize("name", JOBS)
def test_executed_plans_have_no_cross_join_python_udf_or_exact_percentile(name, runs):
    for case in runs.cases.values():
        operators = case.steps(JOBS[name])
        assert operators and not list(
            filter(UNSCALABLE_OPERATOR_PATTERN.search, operators)
        )


def test_detects_cross_join_in_table_write(spark, tmp_path):
    with recording(spark) as tag:
        publish(
            spark,
            tmp_path,
            {"pairs": spark.range(2).crossJoin(spark.range(2).toDF("other"))},
        )["pairs"].collect()
    assert any(
        map(UNSCALABLE_OPERATOR_PATTERN.search, get_recorded_operators(spark, tag))
    )
