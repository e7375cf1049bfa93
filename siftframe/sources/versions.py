"""Replace output atomically, without exposing a partial write or destroying the previous version.

Spark's overwrite mode deletes the old files first, so a failure mid-write leaves nothing to read. Here every write
goes to a new numbered subfolder and is committed by adding a marker file. Readers use the latest committed version.
No rename is needed, so this works the same on object stores. Only one application should write to a folder at a time.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siftframe.runtime.concurrency import run_concurrently
from siftframe.runtime.files import HadoopPath

COMMIT_MARKER = "_COMPLETE"
MAX_NESTING_DEPTH = 3
VERSION_NAME_PATTERN = re.compile(r"v(?P<number>\d+)-(?P<kind>full|changes)-[0-9a-f]+")


@dataclass(frozen=True, order=True)
class Version:
    """A committed write: either a full snapshot or a delta on top of the preceding versions."""

    number: int
    is_full: bool
    path: str


class VersionedFolder:
    """Manage the versions stored under one path.

    An instance that writes repeatedly deletes its own old versions, retaining the previous snapshot and its deltas
    for active readers. It never deletes versions from other runs; a retention job can find those that are safe to
    delete with :meth:`superseded`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._written: list[Version] = []

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        committed = []
        for marker in HadoopPath(
            self.spark, f"{self.path}/v*/{COMMIT_MARKER}"
        ).matches():
            path = marker.removesuffix(f"/{COMMIT_MARKER}")
            if name_match := VERSION_NAME_PATTERN.fullmatch(path.rsplit("/", 1)[-1]):
                committed.append(
                    Version(
                        int(name_match["number"]), name_match["kind"] == "full", path
                    )
                )
        return sorted(committed)

    def live(self) -> list[Version]:
        """Return the latest full snapshot and all later deltas, deduplicated by version number."""
        versions = list(
            {version.number: version for version in self.versions()}.values()
        )
        last_snapshot_index = max(
            (i for i, version in enumerate(versions) if version.is_full), default=0
        )
        return versions[last_snapshot_index:]

    def superseded(self) -> list[Version]:
        """Return the committed versions that new readers no longer use."""
        return sorted(set(self.versions()) - set(self.live()))

    def exists(self) -> bool:
        return bool(self.versions())

    def latest(self) -> Version:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(
                f"There is no complete saved version in {self.path}."
            )
        return versions[-1]

    def add(
        self,
        write_fn: Callable[[str], object],
        number: int | None = None,
        is_full: bool = True,
    ) -> Version:
        """Call ``write_fn`` with a new version path and commit the version if the call succeeds."""
        if number is None:
            number = max((version.number + 1 for version in self.versions()), default=0)
        path = f"{self.path}/v{number:08d}-{'full' if is_full else 'changes'}-{uuid.uuid4().hex[:12]}"
        write_fn(path)
        HadoopPath(self.spark, f"{path}/{COMMIT_MARKER}").touch()
        self._written.append(Version(number, is_full, path))
        self._remove_own_old_versions()
        return self._written[-1]

    def add_tables(self, tables: Mapping[str, DataFrame]) -> Version:
        """Write related tables concurrently as Parquet and commit them atomically as one version."""

        def write_tables(path: str) -> None:
            run_concurrently(
                self.spark,
                {
                    name: partial(df.write.parquet, f"{path}/{name}")
                    for name, df in tables.items()
                },
            )

        return self.add(write_tables)

    def _remove_own_old_versions(self) -> None:
        snapshot_indices = [
            i for i, version in enumerate(self._written) if version.is_full
        ]
        for _ in range(snapshot_indices[-2] if len(snapshot_indices) > 1 else 0):
            path = self._written.pop(0).path
            HadoopPath(self.spark, f"{path}/{COMMIT_MARKER}").remove()
            HadoopPath(self.spark, path).remove()


def publish(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write related tables as a new version of ``folder`` and return DataFrames that read the written files."""
    path = VersionedFolder(spark, folder).add_tables(tables).path
    return {
        name: spark.read.schema(df.schema).parquet(f"{path}/{name}")
        for name, df in tables.items()
    }


def read_published(
    spark: SparkSession, folder: str, table_names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read tables from the latest version committed by :func:`publish`."""
    path = VersionedFolder(spark, folder).latest().path
    return run_concurrently(
        spark,
        {name: partial(spark.read.parquet, f"{path}/{name}") for name in table_names},
    )


def find_superseded_versions(spark: SparkSession, output_dir: str) -> list[Version]:
    """Return the superseded versions of all versioned folders under ``output_dir``."""
    patterns = [
        f"{str(output_dir).rstrip('/')}/{'*/' * depth}v*/{COMMIT_MARKER}"
        for depth in range(MAX_NESTING_DEPTH + 1)
    ]
    folders = {
        marker.rsplit("/", 2)[0]
        for pattern in patterns
        for marker in HadoopPath(spark, pattern).matches()
    }
    return [
        version
        for folder in sorted(folders)
        for version in VersionedFolder(spark, folder).superseded()
    ]
