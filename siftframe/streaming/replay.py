"""Replay a stored table as a stream, for backfills and testing."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siftframe.runtime.concurrency import run_concurrently
from siftframe.runtime.files import HadoopPath
from siftframe.runtime.limits import MAX_BATCH_BYTES
from siftframe.runtime.sizes import estimate_size_bytes
from siftframe.sources.catalog import enforce_schema, read_dataset, resolve_table_path
from siftframe.sources.versions import VersionedFolder

# By default, the file source skips new files whose timestamp is over a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"


class ChangedSourceError(RuntimeError):
    """An already ingested file was modified or deleted, so the stream's results can no longer be kept correct."""


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    folder: str,
    min_batches: int = 3,
) -> DataFrame:
    """Read a dataset as a stream, enforcing its declared schema and leaving its rows unchanged.

    Each batch is limited to ``spark.siftframe.batchBytes`` or a single file, and there are roughly ``min_batches`` or
    more. The file source reads whole files, so a table that initially has fewer files than that is staged as smaller
    files under ``folder``. Each run ingests the files added since the previous run, and raises
    :class:`ChangedSourceError` if an already ingested file has changed.
    """
    source_df, path = read_dataset(spark, data_dir, table_name), resolve_table_path(
        spark, data_dir, table_name
    )
    staging_folder = VersionedFolder(spark, f"{folder}/arrivals")
    use_staging = staging_folder.exists() or len(source_df.inputFiles()) < min_batches
    manifest_folder = VersionedFolder(spark, f"{folder}/source_files")
    new_files_df = _find_new_files(
        spark,
        path,
        [
            version.path
            for version in [*staging_folder.versions(), *manifest_folder.versions()]
        ],
    )

    def stage_rows(version_path: str) -> None:
        file_paths = [row.path for row in new_files_df.select("path").collect()]
        partition_options = (
            {"basePath": path} if HadoopPath(spark, path).is_folder() else {}
        )
        df = (
            spark.read.schema(source_df.schema)
            .options(**partition_options)
            .parquet(*file_paths)
        )
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / min_batches)
        ).parquet(f"{version_path}/rows")

    def ingest_new_files(version_path: str) -> None:
        write_tasks = {
            "files": partial(new_files_df.write.parquet, f"{version_path}/files")
        }
        run_concurrently(
            spark,
            write_tasks
            | ({"rows": partial(stage_rows, version_path)} if use_staging else {}),
        )

    if new_files_df is not None:
        (staging_folder if use_staging else manifest_folder).add(ingest_new_files)
    if use_staging:
        committed_names = ",".join(
            version.path.rsplit("/", 1)[-1] for version in staging_folder.versions()
        )
        path = f"{staging_folder.path}/{{{committed_names}}}/rows"

    n_bytes = estimate_size_bytes(spark.read.schema(source_df.schema).parquet(path))
    batch_bytes = max(min(n_bytes // min_batches, MAX_BATCH_BYTES.get(spark)), 1)
    reader = spark.readStream.schema(source_df.schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    )
    return enforce_schema(reader.parquet(path), table_name)


def _find_new_files(
    spark: SparkSession, path: str, manifest_dirs: list[str]
) -> DataFrame | None:
    """Return the path, size and modification time of the files not listed in any manifest, or None if there are none."""
    current_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length", "modificationTime")
    )
    if not manifest_dirs:
        return current_df
    ingested_df = spark.read.schema(current_df.schema).parquet(
        *[f"{manifest_dir}/files" for manifest_dir in manifest_dirs]
    )
    if changed_file := ingested_df.subtract(current_df).first():
        raise ChangedSourceError(
            f"{changed_file.path} was changed or removed after it was read; use a new output folder."
        )
    new_files_df = current_df.subtract(ingested_df)
    return None if new_files_df.isEmpty() else new_files_df
