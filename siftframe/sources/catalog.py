"""Load datasets by name from a data directory, where each is a Parquet file or directory named ``<name>.parquet``."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siftframe.functions import sql
from siftframe.functions.columns import require_columns
from siftframe.operators.reshaping import project
from siftframe.runtime.concurrency import run_concurrently
from siftframe.runtime.files import HadoopPath
from siftframe.runtime.workspace import materialize
from siftframe.sources.database import Database
from siftframe.sources.schemas import TABLES

PARQUET_SUFFIX = ".parquet"


class UnknownTableError(FileNotFoundError):
    """Raised when the data directory has no dataset with the requested name."""


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a dataset, or raise ``UnknownTableError`` listing the available datasets."""
    base_dir = str(data_dir).rstrip("/")
    path = f"{base_dir}/{name}{PARQUET_SUFFIX}"
    if not HadoopPath(spark, path).exists():
        dataset_paths = HadoopPath(spark, f"{base_dir}/*{PARQUET_SUFFIX}").matches()
        available_names = sorted(
            match.rsplit("/", 1)[-1].removesuffix(PARQUET_SUFFIX)
            for match in dataset_paths
        )
        raise UnknownTableError(
            f"There is no data set {name!r} in {base_dir}; it holds {available_names}."
        )
    return path


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as stored, without schema enforcement."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, name))


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast columns to match the dataset's declared schema, if any. Raises if a column is missing."""
    expected_schema = TABLES.get(name)
    if expected_schema is None or df.schema == expected_schema:
        return df
    require_columns(df, expected_schema.names, f"The data set {name!r}")
    return project(
        df,
        {
            f.name: f"CAST({sql.value(df, f.name)} AS {f.dataType.simpleString()})"
            for f in expected_schema
        },
    )


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset and enforce its schema. Passing the schema to the reader would fill missing columns with nulls."""
    return enforce_schema(read_dataset(spark, data_dir, name), name)


def load_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Load several datasets, listing their files concurrently."""
    return run_concurrently(
        spark, {name: partial(load_table, spark, data_dir, name) for name in names}
    )


def load_from_database(
    spark: SparkSession, database: Database, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Load declared datasets from database tables of the same name, partitioning each read on its first column.

    Each table is read once and materialized, so later passes do not query the database and lookup table sizes are known.
    """

    def load(name: str) -> DataFrame:
        return materialize(
            enforce_schema(
                database.read_table(spark, name, key=TABLES[name].names[0]), name
            )
        )

    return {name: load(name) for name in names}
