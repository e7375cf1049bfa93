"""A merge-on-read table with one row per key. Batches can be upserted in any order and are applied at most once."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from siftframe.functions.literals import create_literal_df
from siftframe.runtime.files import HadoopPath
from siftframe.sources.versions import Version, VersionedFolder

# Metadata file in each version that lists the IDs of the batches it contains.
BATCH_IDS_NAME = "_DELIVERIES"

BatchId = int | str


class MergeOnReadTable:
    """A table that writes each upserted batch as a delta and combines the deltas with ``merge`` on read.

    ``merge`` reduces any rows of the table's ``schema`` to one row per key, for instance by taking a maximum or a
    sum. The cost of an upsert therefore scales with the batch size rather than the table size. Once there are
    ``max_pieces`` live versions, they are compacted into one before the next is added.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        max_pieces: int = 16,
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._schema = schema
        self._merge = merge
        self._max_pieces = max_pieces

    def upsert(self, df: DataFrame, batch_id: BatchId) -> bool:
        """Upsert a batch atomically. Return False without reading ``df`` if ``batch_id`` is already committed."""
        versions = self._folder.live()
        committed_ids = [
            committed_id
            for version in versions
            for committed_id in self._deliveries(version)
        ]
        if batch_id in committed_ids:
            return False
        if len(versions) >= self._max_pieces:
            self._add(
                self._merge(self._scan(versions)),
                committed_ids,
                versions[-1].number,
                is_full=True,
            )
        self._add(self._merge(df), [batch_id], None, is_full=not versions)
        return True

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later upserts do not affect the returned DataFrame."""
        versions = self._folder.live()
        return (
            self._merge(self._scan(versions))
            if len(versions) > 1
            else self._scan(versions)
        )

    def read_apart(self, batch_id: BatchId) -> tuple[DataFrame, DataFrame]:
        """Return the unmerged rows of all other batches and the rows of this batch, as two DataFrames.

        Once the batch has been compacted with others, its rows are part of the first DataFrame.
        """
        versions = self._folder.live()
        batch_versions = [
            version for version in versions if self._deliveries(version) == [batch_id]
        ]
        return self._scan(
            [version for version in versions if version not in batch_versions]
        ), self._scan(batch_versions)

    def _add(
        self,
        df: DataFrame,
        batch_ids: Sequence[BatchId],
        version_number: int | None,
        is_full: bool,
    ) -> None:
        def write_version(path: str) -> None:
            df.write.parquet(path)
            HadoopPath(self._spark, f"{path}/{BATCH_IDS_NAME}").write_text(
                json.dumps(batch_ids)
            )

        self._folder.add(write_version, version_number, is_full)

    def _deliveries(self, version: Version) -> list[BatchId]:
        return json.loads(
            HadoopPath(self._spark, f"{version.path}/{BATCH_IDS_NAME}").read_text()
        )

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *[version.path for version in versions]
        )
