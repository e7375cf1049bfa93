"""Read and write CSV files losslessly, except that empty strings are read back as null."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siftframe.functions.columns import require_columns
from siftframe.operators.reshaping import select_columns
from siftframe.sources.versions import VersionedFolder

# RFC 4180 quoting. By default, Spark escapes with backslashes and trims whitespace on write.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Multiline CSV files are not splittable, so cap each file at a size that a single task can handle.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, **options: object
) -> DataFrame:
    """Read CSV files with a header. A malformed record raises an error instead of producing a row of nulls.

    If ``schema`` is given, its columns are required and matched by name; extra columns, such as a leading row index,
    are ignored. Otherwise, types are inferred from all values, which costs an extra pass over the data.
    """

    def create_reader():
        return spark.read.options(
            **{**CSV_OPTIONS, "multiLine": True, "mode": "FAILFAST", **options}
        )

    if schema is None:
        return create_reader().csv(path, inferSchema=True)
    untyped_df = create_reader().csv(path)
    require_columns(untyped_df, schema.names, f"The CSV at {path}")
    file_schema = StructType(
        [
            schema[field.name] if field.name in schema.names else field
            for field in untyped_df.schema
        ]
    )
    return select_columns(create_reader().schema(file_schema).csv(path), schema.names)


class CsvCache:
    """A table cached as CSV so that later jobs do not have to recompute it."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._schema = schema

    def save(self, df: DataFrame) -> None:
        """Write a new version of the cache. Readers see the previous version until the write completes."""
        self._folder.add(lambda path: write_csv(df, path))

    def read(self) -> DataFrame:
        return read_csv(self._spark, self._folder.latest().path, self._schema)

    def read_without_schema(self) -> DataFrame:
        """Read the cache with schema inference, as an external tool would."""
        return read_csv(self._spark, self._folder.latest().path)

    def load(
        self, build_fn: Callable[[], DataFrame], cached: bool = False
    ) -> DataFrame:
        """Read the cache, rebuilding it first unless ``cached`` is set and a complete version exists."""
        if not (cached and self._folder.exists()):
            self.save(build_fn())
        return self.read()
