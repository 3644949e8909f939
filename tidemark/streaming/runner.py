"""Write a stream to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.session import session_defaults
from tidemark.sources.schemas import SCHEMAS
from tidemark.sources.scratch import releasing_scratch
from tidemark.sources.store import Change, Store

BatchStep = Callable[[Store, DataFrame], Mapping[str, Change]]

# Without a watermark, state grows indefinitely, so it must be kept off the executor heap.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(SCHEMAS[table_name]).options(**options).parquet(folder)
    )


def write_stream_to_store(
    stream: DataFrame, output: str, build_changes: BatchStep, every: str | None = None
) -> StreamingQuery:
    """Commit the result of ``build_changes`` for each micro-batch to the store at ``output``.

    The batch ID is committed with the tables, so replaying a batch after a restart is idempotent.
    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as ``"1 minute"``. If ``build_changes`` uses its batch more than once, it should
    materialize it in the store's session.
    """
    spark = stream.sparkSession

    @releasing_scratch()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(spark, output)
        if batch_id > store.notes.get("batch", -1):
            store.commit(build_changes(store, batch_df), batch=batch_id)
        else:
            # This batch is already committed, but must still be consumed to update Spark's state.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with session_defaults(spark, ROCKSDB_STATE_STORE_CONFIG):
        return writer.option("checkpointLocation", f"{output}/_progress").start()
