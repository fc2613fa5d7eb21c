"""Start streaming queries that pass each micro-batch to a callback or upsert it into a table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetgauge import folders
from fleetgauge.runtime import checkpoint, run_concurrently, session_defaults
from fleetgauge.sinks.store import Table

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
# Streaming state never expires, so keep it on executor disks rather than on the heap.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A micro-batch mostly falls in one table partition, which a single core would write at Spark's default 64 MB per task.
# Batches are cached for only a few seconds, so compression is not worth its cost.
_MICRO_BATCH_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
COMPACT_EVERY_SETTING = "spark.fleetgauge.compactEveryBatches"
_DEFAULT_COMPACT_EVERY = 50


def start_foreach_batch(
    stream: DataFrame,
    checkpoint_dir: str,
    handler: Callable[[DataFrame, str], None],
    mode: str = "append",
    every_seconds: int = 0,
    tables: Sequence[Table] = (),
) -> StreamingQuery:
    """Call ``handler(batch, load_id)`` for each micro-batch, with a trigger interval of ``every_seconds``.

    ``load_id`` identifies the batch. It is stable when Spark retries the batch after a failure, and differs between
    streams with different checkpoint directories. Every ``spark.fleetgauge.compactEveryBatches`` batches, the
    partitions of ``tables`` with at least that many writes are compacted.
    """
    spark = stream.sparkSession
    compact_every = max(
        int(spark.conf.get(COMPACT_EVERY_SETTING, str(_DEFAULT_COMPACT_EVERY))), 2
    )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = f"stream-{spark.sparkContext.getLocalProperty('sql.streaming.queryId')[:8]}.{batch_id:09d}"
        # Stateful queries disable adaptive query execution, but the batch writes need it to balance file sizes.
        batch_conf = batch.sparkSession.conf
        original_aqe_setting = batch_conf.get(_ADAPTIVE_SETTING)
        batch_conf.set(_ADAPTIVE_SETTING, spark.conf.get(_ADAPTIVE_SETTING))
        try:
            # Stopping a query interrupts its thread. Write on a separate thread so the write is cancelled or fully commits.
            with session_defaults(spark, _MICRO_BATCH_SETTINGS), session_defaults(
                batch.sparkSession, _MICRO_BATCH_SETTINGS
            ):
                run_concurrently(spark, partial(handler, batch, load_id))
            if (batch_id + 1) % compact_every == 0:
                run_concurrently(
                    spark,
                    *(
                        partial(table.compact, min_writes=compact_every)
                        for table in tables
                    ),
                )
        finally:
            batch_conf.set(_ADAPTIVE_SETTING, original_aqe_setting)

    with session_defaults(spark, _ROCKSDB_SETTINGS):
        return (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(processingTime=f"{every_seconds:d} seconds")
            .foreachBatch(handle_batch)
            .start()
        )


def batch_number(load_id: str) -> int:
    """Extract the 0-based micro-batch ID from a load ID generated by ``start_foreach_batch``."""
    return int(load_id.rpartition(".")[2])


def has_checkpoint(spark: SparkSession, checkpoint_dir: str) -> bool:
    """Return whether a query has already been started with this checkpoint directory."""
    return bool(folders.glob_paths(spark, checkpoint_dir, "*"))


def start_upserting(
    changes: DataFrame, table: Table, checkpoint_dir: str
) -> StreamingQuery:
    """Upsert each batch of changed rows into ``table``.

    A batch has one partition per state store, and every task that reads one reports all of that store's metrics,
    even from a cache. An upsert takes several passes, so the batch is first rebalanced into as few partitions as
    needed and checkpointed.
    """

    def upsert_batch(batch: DataFrame, _: str) -> None:
        table.upsert(checkpoint(batch.hint("rebalance", *table.spec.key)))

    return start_foreach_batch(
        changes, checkpoint_dir, upsert_batch, mode="update", tables=[table]
    )


def stop_after_next_batch(query: StreamingQuery) -> None:
    """Wait for a newly started query to finish one batch, then stop it. Query failures are propagated."""
    try:
        while query.lastProgress is None and not query.awaitTermination(0.05):
            continue
    finally:
        query.stop()
