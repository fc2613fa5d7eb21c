"""Stateful per-device message tracking for streaming queries.

Each micro-batch runs through the batch tracker, which counts the devices and splits a skewed one into chunks when
that is faster. Spark's keyed state would assign each device to a single task, so device state is instead stored as a
Parquet snapshot in the checkpoint directory, at a few hundred bytes per device. Batches alternate between two
snapshots, so a batch that is retried after a failure can still read the state it started from.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetgauge import folders
from fleetgauge.operators.tracking import (
    DEFAULT_COLLECTION,
    CollectorSettings,
    track_messages_with_state,
)
from fleetgauge.runtime import cached, checkpoint, run_concurrently
from fleetgauge.schemas import DEVICE_STATES
from fleetgauge.sinks.exports import idempotent_writer
from fleetgauge.sinks.store import Table
from fleetgauge.streaming.batches import batch_number, start_foreach_batch


def start_tracking(
    messages: DataFrame,
    checkpoint_dir: str,
    handler: Callable[[DataFrame, str], None],
    *,
    carry: Sequence[str] | None = None,
    settings: CollectorSettings = DEFAULT_COLLECTION,
    initial_memories: Table | None = None,
    every_seconds: int = 0,
    tables: Sequence[Table] = (),
) -> StreamingQuery:
    """Call ``handler(tracked, load_id)`` with each micro-batch's tracked messages, using ``start_foreach_batch``.

    Batches must be in arrival order; rows within a batch need not be. A new stream loads its initial device state
    from ``initial_memories``. Device state never expires.
    """
    snapshots_dir = f"{checkpoint_dir}/{DEVICE_STATES.name}"

    def load_previous_state(batch_id: int) -> DataFrame | None:
        spark = messages.sparkSession
        snapshot_path = f"{snapshots_dir}/load_id={(batch_id - 1) % 2}"
        if batch_id == 0:
            return initial_memories.read() if initial_memories else None
        if not folders.exists(spark, snapshot_path):
            return None
        # Checkpoint because writing the next snapshot invalidates every cache that reads from the snapshots directory.
        return checkpoint(spark.read.schema(DEVICE_STATES.ddl).parquet(snapshot_path))

    def track_batch(batch: DataFrame, load_id: str) -> None:
        batch_id = batch_number(load_id)
        tracking_result = track_messages_with_state(
            batch, load_previous_state(batch_id), carry, settings
        )
        with cached(tracking_result.rows):
            # Materialize the cache first, or each concurrent writer would compute it on its own executors.
            tracking_result.rows.count()
            save_state = partial(
                idempotent_writer(
                    tracking_result.memories(), str(batch_id % 2)
                ).parquet,
                snapshots_dir,
            )
            run_concurrently(
                messages.sparkSession,
                partial(handler, tracking_result.messages(), load_id),
                save_state,
            )

    return start_foreach_batch(
        messages,
        checkpoint_dir,
        track_batch,
        every_seconds=every_seconds,
        tables=tables,
    )
