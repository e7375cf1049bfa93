"""Materialize intermediate tables to shared storage, where they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from siftframe.functions import sql
from siftframe.runtime.files import HadoopPath
from siftframe.runtime.sizes import get_shuffle_partitions

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BYTES_PER_FIELD = 8
OBSERVATION_TIMEOUT_SECONDS = 60

_shared_dir_lock = threading.Lock()
_scratch_paths: list[str] = []


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A session on a single machine falls back to a temporary folder. A cluster has to name one.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can read and write."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="siftframe-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/siftframe/{prefix}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for output ``name``: under ``output_dir`` if given, otherwise a new scratch path."""
    return (
        f"{str(output_dir).rstrip('/')}/{name}"
        if output_dir
        else new_scratch_path(spark, name)
    )


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized table and the metrics collected while writing it."""

    table: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict[str, Any]


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``df`` once and return a scan of the result.

    The result is written as Parquet to the shared directory, so later passes prune columns, skip row groups and survive
    executor loss. It is deleted when the application exits, or earlier by :func:`cleanup_scratch`. The files are
    partitioned by the ``partition_by`` columns, which come last in the result, so filters on them prune partitions.
    """
    path = _write_scratch(
        df.sparkSession,
        lambda path: df.write.parquet(path, partitionBy=list(partition_by) or None),
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like :func:`materialize`, but bucketed by ``key`` so that later joins on that key do not shuffle this table."""
    spark = df.sparkSession
    n_buckets = get_shuffle_partitions(df.sparkSession)
    table_name = f"siftframe_scratch_{uuid.uuid4().hex}"
    writer = (
        df.repartition(n_buckets, sql.name(key))
        .write.format("parquet")
        .bucketBy(n_buckets, key)
        .sortBy(key)
    )
    _write_scratch(spark, lambda path: writer.saveAsTable(table_name, path=path))
    # Bucketing requires a catalog table. The resolved scan keeps the bucket spec, so the catalog entry can be dropped.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete all scratch data materialized by this process. Call this between jobs in a long-lived session.

    Unsaved DataFrames may still depend on that data and cannot be used afterwards.
    """
    while _scratch_paths:
        HadoopPath(spark, _scratch_paths.pop()).remove()


def materialize_with_metrics(df: DataFrame, **metric_exprs: str) -> MaterializedTable:
    """Materialize ``df`` and collect its row count, size and the named SQL aggregates in the same job."""
    row_bytes_expr = sql.sum_terms(
        [_value_size_sql(sql.name(field.name), field.dataType) for field in df.schema]
    )
    agg_exprs = {
        "n_rows": "count(*)",
        "n_bytes": f"coalesce(sum({row_bytes_expr}), 0)",
        **metric_exprs,
    }
    metric_cols = [F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *metric_cols))
    metrics = (
        _await_metrics(observation)
        or materialized_df.agg(*metric_cols).first().asDict()
    )
    return MaterializedTable(
        materialized_df, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics
    )


def _write_scratch(spark: SparkSession, write_fn: Callable[[str], object]) -> str:
    path = new_scratch_path(spark, "scratch")
    write_fn(path)
    HadoopPath(spark, path).remove_at_exit()
    _scratch_paths.append(path)
    return path


def _await_metrics(observation: Observation) -> dict[str, Any]:
    """Return the observed metrics, or an empty dict on timeout, since a busy cluster may drop the listener event."""
    metrics: dict[str, Any] = {}
    thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    thread.start()
    thread.join(OBSERVATION_TIMEOUT_SECONDS)
    return dict(metrics)


def _value_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates the in-memory size of a value, in bytes."""
    match data_type:
        case StringType() | BinaryType():
            payload_size = f"octet_length({expr})"
        case StructType():
            payload_size = sql.sum_terms(
                [
                    _value_size_sql(f"{expr}.{sql.name(f.name)}", f.dataType)
                    for f in data_type
                ]
            )
        case ArrayType():
            payload_size = f"aggregate({expr}, 0L, (size, item) -> size + {_value_size_sql('item', data_type.elementType)})"
        case MapType():
            keys_size = _value_size_sql(
                f"map_keys({expr})", ArrayType(data_type.keyType)
            )
            payload_size = f"{keys_size} + {_value_size_sql(f'map_values({expr})', ArrayType(data_type.valueType))}"
        case _:
            return f"{BYTES_PER_FIELD}L"
    return f"({BYTES_PER_FIELD}L + coalesce({payload_size}, 0))"
