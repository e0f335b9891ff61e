"""``foreachBatch`` helpers for starting streaming queries and publishing each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwright.session import temporary_conf_defaults
from tillwright.sources.scratch import materialize, temporary_materializations
from tillwright.sources.snapshots import Snapshot

DEFAULT_TRIGGER_INTERVAL = "60 seconds"

# Deduplication state never expires, so use RocksDB to keep it on executor disk rather than on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream_df: DataFrame,
    output: str,
    name: str,
    interval: str | None,
    handler: Callable[[DataFrame, int], object],
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its ID. The last batch is replayed after a failure.

    Each batch is materialized first, so streaming state is updated exactly once however often the batch is read.
    This also binds the batch to the caller's session, where adaptive query execution is available.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_materializations(spark):
            handler(materialize(batch_df, spark), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{output}/_streams/{name}"
    ).trigger(**trigger)
    with temporary_conf_defaults(spark, _STATE_STORE_CONF):
        return writer.foreachBatch(process_batch).start()


def publish_batches(
    stream_df: DataFrame,
    output: str,
    name: str,
    interval: str | None,
    stage_batch: Callable[[DataFrame, Snapshot], Snapshot],
) -> StreamingQuery:
    """Atomically publish each ``stage_batch`` result with its batch ID, skipping batches already published."""
    batch_id_key = f"{name}_batch"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        current = Snapshot.open(batch_df.sparkSession, output)
        if batch_id > current.marks.get(batch_id_key, -1):
            stage_batch(batch_df, current).mark(**{batch_id_key: batch_id}).publish()

    return start_foreach_batch(stream_df, output, name, interval, publish_batch)
