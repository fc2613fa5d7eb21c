"""The streaming collector, and standalone queries for its individual outputs."""

import logging
import time
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.numeric import MAX_BIGINT, total
from fleetgauge.operators import collection
from fleetgauge.operators.routing import filter_by_routes
from fleetgauge.operators.tracking import DEFAULT_COLLECTION, CollectorSettings
from fleetgauge.plans.collector import CollectorOutput, backfill
from fleetgauge.runtime import run_concurrently
from fleetgauge.schemas import (
    DEVICE_STATES,
    LATENCY_METRICS,
    QUALITY_EVENTS,
    RAW_TABLES,
    READINGS,
    REJECTIONS,
    TableSpec,
    columns_of_type,
)
from fleetgauge.sinks.store import Store
from fleetgauge.streaming.batches import has_checkpoint
from fleetgauge.streaming.tracking import start_tracking

_log = logging.getLogger(__name__)

SEQUENCE_STATUSES = TableSpec(
    "sequence_verdicts",
    {"msg_id": "bigint", "device_id": "string"}
    | columns_of_type("bigint", "seq", "uptime_s")
    | {"status": "string", "lost": "bigint"},
    key=("msg_id",),
)
BATCH_COUNTERS = TableSpec(
    "collector_counters",
    {"batch": "string"} | columns_of_type("bigint", *collection.COUNTERS),
    ("batch",),
)

Publisher = Callable[[Mapping[str, int]], None]


def log_totals(totals: Mapping[str, int]) -> None:
    _log.info("collector totals: %s", dict(totals))


class RunningTotals:
    """Cumulative collector counters. Each batch's counts are keyed by load ID so that retries are not double-counted."""

    def __init__(self, store: Store, publish: Publisher = log_totals) -> None:
        self._table = store.table(BATCH_COUNTERS)
        self._publish = publish
        self._totals: dict[str, int] | None = None

    def read(self) -> DataFrame:
        """Return one row with the totals over all batches so far."""
        return self._sum(self._table.read())

    def add(self, counts: Mapping[str, int], load: str) -> None:
        """Store one batch's counts and publish the new totals."""
        if self._totals is None:
            self._totals = (
                self._sum(self._table.read().filter(f"batch <> '{load}'"))
                .first()
                .asDict()
            )
        count_exprs = (f"{count}L AS {name}" for name, count in counts.items())
        self._table.append(
            self._table.spark.range(0, 1, 1, 1).selectExpr(
                f"'{load}' AS batch", *count_exprs
            ),
            load,
        )
        self._totals = {
            name: min(self._totals[name] + count, MAX_BIGINT)
            for name, count in counts.items()
        }
        collection.warn_if_saturated(self._totals)
        self._publish(self._totals)

    @staticmethod
    def _sum(batch_counts: DataFrame) -> DataFrame:
        return batch_counts.selectExpr(
            *(f"{total(name)} AS {name}" for name in collection.COUNTERS)
        )


def start_collector(
    messages: DataFrame,
    output: CollectorOutput,
    progress: str,
    *,
    settings: CollectorSettings = DEFAULT_COLLECTION,
    after_backfill: bool = False,
    measure: bool = False,
    arrival_ms: Callable[[], Column] = partial(F.col, "recv_ms"),
    publish: Publisher = log_totals,
    every_seconds: int = 0,
) -> StreamingQuery:
    """Validate, deduplicate and store messages as they arrive. The outputs match those of a backfill.

    With ``after_backfill``, a new stream starts from the device state that the backfill saved in ``output``.

    With ``measure``, the collector measures its own latency instead of using the timings recorded with the messages.
    ``proc_ms`` is then the wall-clock time from a message's ``arrival_ms`` until its batch is validated, including
    the wait for the trigger, and ``write_ms`` is the time from validation until the batch is stored.
    """
    store = output.store
    totals = RunningTotals(output.store, publish)

    def process_batch(tracked: DataFrame, load: str) -> None:
        if measure:
            write = partial(
                _write_and_record_latency, tracked, arrival_ms(), output, load
            )
        else:
            write = partial(output.write, tracked, load)
        run_concurrently(
            output.spark, write, lambda: totals.add(_compute_counters(tracked), load)
        )

    return start_tracking(
        messages,
        progress,
        process_batch,
        settings=settings,
        initial_memories=store.table(DEVICE_STATES) if after_backfill else None,
        every_seconds=every_seconds,
        tables=[store.table(spec) for spec in (*RAW_TABLES, BATCH_COUNTERS)],
    )


def hand_over(
    capture: DataFrame,
    messages: DataFrame,
    output: CollectorOutput,
    progress: str,
    *,
    settings: CollectorSettings = DEFAULT_COLLECTION,
    **live_options,
) -> StreamingQuery:
    """Backfill ``capture``, then process the stream of later ``messages`` as if both were a single input.

    Later calls resume from the checkpoint: once streaming has started, the backfill is skipped.
    """
    if output.dry_run:
        raise ValueError("a dry run saves no memories, so it cannot be handed over")
    if not has_checkpoint(output.spark, progress):
        backfill(capture, output, settings)
    return start_collector(
        messages,
        output,
        progress,
        settings=settings,
        after_backfill=True,
        **live_options,
    )


def _compute_counters(tracked: DataFrame) -> dict[str, int]:
    return collection.counters(tracked).first().asDict()


def _write_and_record_latency(
    tracked: DataFrame, arrival_ms: Column, output: CollectorOutput, load: str
) -> None:
    validated_at_ms = time.time() * 1000
    timed_df = tracked.withColumn(
        "proc_ms", F.greatest(validated_at_ms - arrival_ms, F.lit(0.0))
    )
    output.write(timed_df, load, [READINGS, QUALITY_EVENTS, REJECTIONS])
    write_ms = time.time() * 1000 - validated_at_ms
    output.write(
        timed_df.withColumn("write_ms", F.lit(write_ms)),
        f"timings-{load}",
        [LATENCY_METRICS],
    )


def start_counters(
    messages: DataFrame,
    store: Store,
    progress: str,
    settings: CollectorSettings = DEFAULT_COLLECTION,
    publish: Publisher = log_totals,
) -> StreamingQuery:
    """Maintain only the collector's running totals, which can be read with ``RunningTotals``."""
    totals = RunningTotals(store, publish)
    return start_tracking(
        filter_by_routes(messages, "telemetry"),
        progress,
        lambda tracked, load: totals.add(_compute_counters(tracked), load),
        carry=collection.COUNTER_INPUTS,
        settings=settings,
        tables=[store.table(BATCH_COUNTERS)],
    )


def start_sequence_verdicts(
    messages: DataFrame,
    store: Store,
    progress: str,
    settings: CollectorSettings = DEFAULT_COLLECTION,
) -> StreamingQuery:
    """Append each accepted message's sequence status to a table exactly once. Statuses are never updated."""
    table = store.table(SEQUENCE_STATUSES)
    filtered_messages = filter_by_routes(messages, "telemetry")

    def append_batch(tracked: DataFrame, load: str) -> None:
        table.append(collection.verdicts(tracked), load)

    return start_tracking(
        filtered_messages,
        progress,
        append_batch,
        carry=(),
        settings=settings,
        tables=[table],
    )


def start_write_latencies(
    messages: DataFrame,
    store: Store,
    progress: str,
    settings: CollectorSettings = DEFAULT_COLLECTION,
) -> StreamingQuery:
    """Append each stored reading's latency, with the device's latest round-trip time, to the metrics table."""
    table = store.table(LATENCY_METRICS)
    filtered_messages = filter_by_routes(messages, "telemetry", "pong")

    def append_batch(tracked: DataFrame, load: str) -> None:
        write_latencies = collection.compute_write_latencies(tracked)
        table.append(
            write_latencies.selectExpr(
                "*", "'write' AS kind", "double(NULL) AS rtt_ms"
            ),
            load,
        )

    return start_tracking(
        filtered_messages,
        progress,
        append_batch,
        carry=collection.LATENCY_INPUTS,
        settings=settings,
        tables=[table],
    )
