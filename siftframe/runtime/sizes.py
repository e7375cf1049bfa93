"""Size estimates that do not trigger a Spark job, and the partitioning heuristics based on them."""

import re

from pyspark.sql import DataFrame, SparkSession

# Below this size per core, a source may have too few row groups to give every core a task.
BYTES_PER_CORE = 4 * 1024 * 1024

# Minimum amount of source data that justifies the overhead of a separate task.
BYTES_PER_TASK = 192 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, or a very large value if the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_auto_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's automatic broadcast join threshold in bytes, or a negative value if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_num_salt_buckets(spark: SparkSession) -> int:
    """Return the number of salt buckets for a hot key: several per partition, as hashing distributes them unevenly."""
    return 4 * get_shuffle_partitions(spark)


def repartition_if_small(
    df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition before expensive per-row work if the source table is small enough to leave cores idle.

    A large source already has enough partitions and is never shuffled here.
    """
    source_df = df if source_df is None else source_df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(source_df)
    n_tasks = min(n_cores, size_bytes // BYTES_PER_TASK)
    has_idle_cores = (
        size_bytes < n_cores * BYTES_PER_CORE
        and max(len(source_df.inputFiles()), 1) < n_tasks
    )
    return df.repartition(n_tasks) if has_idle_cores else df
