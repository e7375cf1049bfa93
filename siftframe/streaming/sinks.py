"""Exactly-once sinks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from siftframe.sources.keyed_table import MergeOnReadTable

# Use RocksDB to keep unbounded state on disk. Settings already set on the session take precedence.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer that triggers every ``interval`` or, if None, processes available data and stops."""
    trigger_options = (
        {"processingTime": interval} if interval else {"availableNow": True}
    )
    return stream_df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger_options
    )


def append_to_table(
    stream_df: DataFrame, folder: str, table_name: str, interval: str | None = None
) -> StreamingQuery:
    """Append the stream to the Parquet table ``folder/table_name``.

    The file sink's metadata log hides the files of a failed batch from Spark readers.
    """
    return (
        build_stream_writer(stream_df, f"{folder}/progress/{table_name}", interval)
        .format("parquet")
        .start(f"{folder}/{table_name}")
    )


def upsert_stream(
    stream_df: DataFrame,
    table: MergeOnReadTable,
    checkpoint_dir: str,
    transform: Callable[[DataFrame], DataFrame],
    interval: str | None = None,
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Upsert ``transform(batch_df)`` for each batch, using the batch ID to make retries idempotent.

    A stateful query commits its state only if the whole batch is consumed, which a skipped upsert or an empty join
    would prevent. Such queries should pass ``condense``, a pre-aggregation that is always materialized first and
    whose result is used in place of the batch.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(transform(batch_df), batch_id)

    def aggregate_and_upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregated_df = condense(batch_df).persist()
        try:
            aggregated_df.count()
            upsert_batch(aggregated_df, batch_id)
        finally:
            aggregated_df.unpersist()

    writer = build_stream_writer(stream_df, checkpoint_dir, interval).outputMode(
        "update"
    )
    return writer.foreachBatch(
        aggregate_and_upsert_batch if condense else upsert_batch
    ).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. Stop all of them if one fails or the wait is interrupted."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, and restore the session config on exit."""
    added_keys = [
        key for key in ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in added_keys:
        spark.conf.set(key, ROCKSDB_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)
