"""Run each job once per set of source tables and cache the result for reuse across tests."""

from concurrent.futures import Executor, Future
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from siftframe.jobs import Job, has_output_dir
from siftframe.sources.versions import read_published
from tests.comparing import connect_duckdb
from tests.plan_log import get_recorded_operators, recording


@dataclass(frozen=True)
class Result:
    table: pa.Table
    dtypes: list[tuple[str, str]]
    tag: str


@dataclass(frozen=True)
class Case:
    name: str
    spark: SparkSession
    data_dir: Path
    output_dir: Path
    runs: "Runs"

    def result(self, job: Job) -> Result:
        return self.runs.start(job)[self.name].result()

    def run(self, job: Job) -> pd.DataFrame:
        return self.result(job).table.to_pandas()

    def query(self, sql: str) -> pd.DataFrame:
        """Run a DuckDB query against the source tables. Nulls in numeric columns are returned as NaN."""
        with connect_duckdb(self.data_dir) as connection:
            return pa.table(connection.sql(sql)).to_pandas()

    def saved(self, job: Job, subdir: str, table_name: str) -> pd.DataFrame:
        """Read a table published by the job."""
        self.result(job)
        path = self.output_dir / job.__name__ / subdir
        return (
            read_published(self.spark, str(path), [table_name])[table_name]
            .toArrow()
            .to_pandas()
        )

    def steps(self, job: Job) -> list[str]:
        """Return the physical operators of every query the job ran."""
        return get_recorded_operators(self.spark, self.result(job).tag)

    def execute(self, job: Job) -> Result:
        output_args = (
            [str(self.output_dir / job.__name__)] if has_output_dir(job) else []
        )
        with recording(self.spark) as tag:
            df = job(self.spark, str(self.data_dir), *output_args)
            return Result(df.toArrow(), df.dtypes, tag)


class Runs:
    """Run jobs on all test cases concurrently, since small Spark jobs spend most of their time waiting."""

    def __init__(self, pool: Executor):
        self.cases: dict[str, Case] = {}
        self._pool = pool
        self._results: dict[Job, dict[str, Future]] = {}

    def add_case(
        self, name: str, spark: SparkSession, data_dir: Path, output_dir: Path
    ) -> None:
        self.cases[name] = Case(name, spark, data_dir, output_dir, self)

    def start(self, job: Job) -> dict[str, Future]:
        if job not in self._results:
            self._results[job] = {
                name: self._pool.submit(case.execute, job)
                for name, case in self.cases.items()
            }
        return self._results[job]
