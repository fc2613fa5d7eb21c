"""Periodically refresh the processed table by reprocessing a lookback window."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.operators.preparation import JOB_SETTINGS, PreparationSettings
from fleetgauge.plans.preprocess import DEFAULT_LOOKBACK, refresh_recent
from fleetgauge.sinks.partition_writes import IncompleteTableError
from fleetgauge.sinks.store import Store
from fleetgauge.sources.tables import Source
from fleetgauge.streaming.batches import start_foreach_batch

_log = logging.getLogger(__name__)


def start_refresh_loop(
    source: Source,
    store: Store,
    checkpoint_dir: str,
    *,
    every_seconds: int = 60,
    lookback: timedelta = DEFAULT_LOOKBACK,
    exports: str | None = None,
    settings: PreparationSettings = JOB_SETTINGS,
    clock: Callable[[], datetime] = partial(datetime.now, UTC),
) -> StreamingQuery:
    """Reprocess the lookback window ending at ``clock()`` immediately, then every ``every_seconds`` until stopped.

    If a collector replaces a readings file while it is being read, that run is skipped and the next one catches up.
    """
    ticks = (
        store.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )

    def refresh(_tick: DataFrame, _load_id: str) -> None:
        as_of = clock()
        try:
            refresh_recent(
                source,
                store,
                as_of,
                lookback=lookback,
                exports=exports,
                settings=settings,
            )
        except (Py4JJavaError, PySparkException, IncompleteTableError) as error:
            if not isinstance(
                error, IncompleteTableError
            ) and "FAILED_READ_FILE.FILE_NOT_EXIST" not in str(error):
                raise
            _log.warning(
                "readings changed during the refresh as of %s, which is left to the next one",
                as_of,
            )
        else:
            _log.info("processed table refreshed as of %s", as_of)

    return start_foreach_batch(
        ticks, checkpoint_dir, refresh, every_seconds=every_seconds
    )
