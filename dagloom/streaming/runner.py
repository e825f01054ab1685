"""Helpers for reading a table as a stream and processing all available micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dagloom.scratch import scratch_scope
from dagloom.sources.tables import Tables

# Defaults; settings in the caller's session take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def open_stream(
    tables: Tables, table_name: str, files_per_batch: int | None
) -> DataFrame:
    """Read a table as a stream in a cloned session configured with ``STATE_STORE_SETTINGS``."""
    return Tables(_clone_session_with_state_store(tables.spark), tables.folder).stream(
        table_name, files_per_batch
    )


def deduplicate_stream(stream_df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep the first row for each key. No watermark is used, so duplicates are dropped however late they arrive.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a hot key would overload
    one task. To limit this skew, each task first deduplicates its own Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = (
                pa.table(batch)
                .select(key_columns)
                .append_column("row", pa.array(range(len(batch))))
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("row", "min")])["row_min"]
            yield batch.take(first_indices.combine_chunks())

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates(key_columns)


def process_available_batches(
    stream_df: DataFrame,
    output_path: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with the new or updated rows and the batch ID of each available micro-batch.

    Offsets and state are checkpointed under ``output_path``. On restart, Spark replays the unfinished batch
    with the same ID, so ``process_batch`` must be idempotent.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(on_batch)
    writer.option("checkpointLocation", f"{output_path}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()


def _clone_session_with_state_store(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**STATE_STORE_SETTINGS, **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session
