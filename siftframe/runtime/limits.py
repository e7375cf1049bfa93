"""Size thresholds at which operators switch strategy. Each is a Spark setting that can be tuned per session."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum uncompressed size of a broadcast table, in bytes. Larger tables use a salted shuffle join.
MAX_BROADCAST_BYTES = IntSetting("spark.siftframe.broadcastBytes", 128 * 1024 * 1024)

# Maximum number of rows sorted by a single task. Larger inputs are range-partitioned first.
MAX_SORT_ROWS = IntSetting("spark.siftframe.sortRows", 128 * 1024)

# Maximum number of levels pivoted into columns of a table or dense grid. Exceeding it raises; levels are never dropped.
MAX_LEVELS = IntSetting("spark.siftframe.maxLevels", 10_000)

# Maximum total size of the source files in a streaming micro-batch, in bytes.
MAX_BATCH_BYTES = IntSetting("spark.siftframe.batchBytes", 8 * 1024**3)
