"""Collector job: ingests device messages into readings, events, latency metrics and dead letters."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators import collection
from fleetgauge.operators.tracking import (
    DEFAULT_COLLECTION,
    CollectorSettings,
    TrackingResult,
    track_messages_with_state,
)
from fleetgauge.runtime import checkpoint, run_concurrently
from fleetgauge.schemas import (
    ARRIVAL_ORDER,
    DEAD_LETTERS,
    DEVICE_STATES,
    LATENCY_METRICS,
    POINT_LOG_LINES,
    QUALITY_EVENTS,
    RAW_TABLES,
    READINGS,
    REJECTIONS,
    TableSpec,
)
from fleetgauge.sinks.exports import read_dead_letters, write_dead_letters
from fleetgauge.sinks.point_log import write_point_log
from fleetgauge.sinks.store import Store
from fleetgauge.sources.point_log import PointLog

_TRANSFORM_BY_TABLE = {
    READINGS.name: collection.readings,
    QUALITY_EVENTS.name: collection.quality_events,
    REJECTIONS.name: collection.rejections,
    LATENCY_METRICS.name: collection.latency_metrics,
}


@dataclass(frozen=True)
class CollectorOutput:
    """The collector's sink: the store's tables under ``root``, or a point log there in a dry run.

    Dead letters are written to a JSON Lines folder under ``root`` in both modes.
    """

    spark: SparkSession
    root: str
    dry_run: bool = False

    @property
    def store(self) -> Store:
        return Store(self.spark, self.root)

    def point_log(self) -> PointLog:
        return PointLog.from_folder(self.spark, self._folder(POINT_LOG_LINES))

    def dead_letters(self) -> DataFrame:
        return read_dead_letters(self.spark, self._folder(DEAD_LETTERS))

    def write(
        self,
        tracked_df: DataFrame,
        load_id: str,
        tables: Sequence[TableSpec] = RAW_TABLES,
        may_overlap: bool = False,
    ) -> None:
        """Derive and write ``tables`` from tracked messages. Dead letters are written along with the rejections.

        ``load_id`` identifies the batch and makes the write idempotent. Events are appended, unless the messages
        ``may_overlap`` another load, in which case they are upserted by key. Readings are always upserted.
        """
        outputs = [
            (spec, _TRANSFORM_BY_TABLE[spec.name](tracked_df)) for spec in tables
        ]
        if self.dry_run:
            writes = [
                partial(
                    write_point_log, outputs, self._folder(POINT_LOG_LINES), load_id
                )
            ]
        else:
            writes = [
                self._table_write(spec, df, load_id, may_overlap)
                for spec, df in outputs
            ]
        if REJECTIONS in tables:
            dead_letters_df = collection.dead_letters(tracked_df)
            writes.append(
                partial(
                    write_dead_letters,
                    dead_letters_df,
                    self._folder(DEAD_LETTERS),
                    load_id,
                    may_overlap,
                )
            )
        run_concurrently(self.spark, *writes)

    def _table_write(
        self, spec: TableSpec, df: DataFrame, load_id: str, may_overlap: bool
    ) -> Callable[[], None]:
        table = self.store.table(spec)
        if spec == READINGS:
            return partial(table.upsert, collection.deduplicate_by_latest_arrival(df))
        return (
            partial(table.upsert, df)
            if may_overlap
            else partial(table.append, df, load_id)
        )

    def _folder(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}"


def backfill(
    messages: DataFrame,
    output: CollectorOutput,
    settings: CollectorSettings = DEFAULT_COLLECTION,
) -> DataFrame:
    """Ingest a captured backlog idempotently and return its tracked messages.

    Sequence state starts empty, so each device's first message in the capture has the status ``first``. The final
    device states are saved to the store so that a streaming collector can resume from them.
    """
    tracking_df, load_id = run_concurrently(
        output.spark,
        lambda: checkpoint(track_messages_with_state(messages, settings=settings).rows),
        partial(_fingerprint_capture, messages, settings.group),
    )
    result = TrackingResult(tracking_df)
    writes = [partial(output.write, result.messages(), load_id, may_overlap=True)]
    if not output.dry_run:
        writes.append(
            partial(output.store.table(DEVICE_STATES).upsert, result.memories())
        )
    run_concurrently(output.spark, *writes)
    return result.messages()


def _fingerprint_capture(messages: DataFrame, group: str | None) -> str:
    """Build a load ID from an order-independent hash of the messages' arrival keys and the group."""
    digest = F.bit_xor(F.xxhash64(*ARRIVAL_ORDER, F.lit(group)))
    return f"capture-{messages.select(F.hex(F.coalesce(digest, F.lit(0)))).first()[0]}"
