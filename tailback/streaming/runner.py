"""Run streaming queries in micro-batches with idempotent writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tailback.session import batched_listing, setting
from tailback.storage.scratch import scratch_scope

BatchHandler = Callable[[DataFrame, str], None]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_available_now(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the last run with this checkpoint, then stop.

    ``handler`` receives each micro-batch and a load id. After a failure, Spark replays the batch
    with the same load id and tables skip committed loads, which gives exactly-once semantics.
    Scratch data is deleted after each batch. State grows with the number of ids, so RocksDB is used.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handler(batch_df, f"stream-{query_id}-{batch_id}")

    spark = stream_df.sparkSession
    with batched_listing(spark), setting(
        spark, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
    ):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
