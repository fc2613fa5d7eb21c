"""Replay a recorded table as a stream, to run a streaming job on historical data."""

import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetgauge import folders
from fleetgauge.runtime import work_folder
from fleetgauge.schemas import TableSpec
from fleetgauge.sources.messages import stream_files

BATCH_ROWS_SETTING = "spark.fleetgauge.replayBatchRows"
_DEFAULT_BATCH_ROWS = 2_000_000
_MIN_FILE_ROWS = 5_000


class Replay:
    """Range-partitions ``df`` into batches by ``order_by`` and delivers them to ``stream`` one at a time.

    Uses at least ``min_batches`` batches, and more if one would exceed ``spark.fleetgauge.replayBatchRows``.
    ``delivered_ms`` is the wall-clock time at which the latest batch was delivered.
    """

    def __init__(
        self,
        df: DataFrame,
        spec: TableSpec,
        order_by: Sequence[str],
        min_batches: int = 3,
    ) -> None:
        self._spark = df.sparkSession
        self._folder = work_folder(self._spark, f"replay-{spec.name}")
        row_count = df.count()
        self.delivered_ms = 0.0
        rows_per_batch = int(
            self._spark.conf.get(BATCH_ROWS_SETTING, str(_DEFAULT_BATCH_ROWS))
        )
        batch_count = max(min_batches, math.ceil(row_count / rows_per_batch))
        files_per_batch = min(
            self._spark.sparkContext.defaultParallelism,
            row_count // batch_count // _MIN_FILE_ROWS + 1,
        )
        # Use the input partition ID as a tiebreaker so that rows with a skewed sort key can be split across ranges.
        (
            df.selectExpr("*", "spark_partition_id() AS _split")
            .repartitionByRange(batch_count * files_per_batch, *order_by, "_split")
            .selectExpr(
                *df.columns, f"spark_partition_id() div {files_per_batch} AS batch"
            )
            .write.partitionBy("batch")
            .parquet(f"{self._folder}/waiting")
        )
        self._waiting = [
            batch_id
            for batch_id in range(batch_count)
            if folders.exists(self._spark, self._waiting_path(batch_id))
        ]
        self.stream = stream_files(self._spark, f"{self._folder}/arrived/*", spec)

    def deliver(self) -> bool:
        """Move the next pending batch into the stream's input directory. Return False if none remain."""
        if not self._waiting:
            return False
        batch_id = self._waiting.pop(0)
        self.delivered_ms = time.time() * 1000
        folders.move(
            self._spark,
            self._waiting_path(batch_id),
            f"{self._folder}/arrived/{batch_id}",
        )
        return True

    def _waiting_path(self, batch_id: int) -> str:
        return f"{self._folder}/waiting/batch={batch_id}"


def run_replay(
    query: StreamingQuery, *replays: Replay, batches: float = math.inf
) -> None:
    """Feed a running query until its replays are exhausted or the ``batches`` limit is reached, then stop it."""
    try:
        delivered_count = 0
        while delivered_count < batches and sum(replay.deliver() for replay in replays):
            query.processAllAvailable()
            delivered_count += 1
        query.processAllAvailable()
    finally:
        query.stop()
