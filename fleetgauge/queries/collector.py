"""End-to-end collector queries, in backfill and streaming modes."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions import exprs
from fleetgauge.functions.numeric import total
from fleetgauge.operators import collection
from fleetgauge.periods import to_micros
from fleetgauge.plans.collector import CollectorOutput, backfill
from fleetgauge.plans.maintenance import load_readings
from fleetgauge.queries.recording import Recording, new_checkpoint_path, new_store
from fleetgauge.runtime import work_folder
from fleetgauge.schemas import (
    ARRIVAL_ORDER,
    LATENCY_METRICS,
    MESSAGES,
    RAW_TABLES,
    READINGS,
)
from fleetgauge.sensors import SENSORS
from fleetgauge.sinks.store import Store
from fleetgauge.sources.replay import Replay, run_replay
from fleetgauge.streaming.collector import (
    SEQUENCE_STATUSES,
    RunningTotals,
    hand_over,
    log_totals,
    start_collector,
    start_counters,
    start_sequence_verdicts,
    start_write_latencies,
)

_HANDOVER_TIME = datetime(2025, 3, 11, 10, 21, tzinfo=UTC)


def collector_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the captured messages into an empty store and return the readings table."""
    output = _new_output(spark)
    backfill(Recording(spark, data_dir).messages(), output)
    return _collected_readings(output.store)


def collector_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captured messages through the streaming collector and return the readings table."""
    return _collected_readings(_run_live(spark, data_dir))


def collector_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the collector mid-stream, resume it from its checkpoint and return totals per table and device."""
    replay = Recording(spark, data_dir).message_replay()
    output = _new_output(spark)
    checkpoint_path = new_checkpoint_path(spark)
    run_replay(
        start_collector(replay.stream, output, checkpoint_path), replay, batches=1
    )
    run_replay(start_collector(replay.stream, output, checkpoint_path), replay)
    return (
        _union_stored_tables(output.store)
        .groupBy("table_name", "device_id")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                f"{total('lost')} AS lost",
                "sum(net_ms) AS net_ms_sum",
            )
        )
    )


def collector_handover(
    spark: SparkSession, data_dir: str, handover: datetime = _HANDOVER_TIME
) -> DataFrame:
    """Backfill messages received before ``handover``, stream the rest and return all stored rows."""
    recording = Recording(spark, data_dir)
    output = _new_output(spark)
    is_backlog = F.col("recv_ms") < to_micros(handover) // 1000
    replay = Replay(
        recording.read(MESSAGES).filter(~is_backlog), MESSAGES, ARRIVAL_ORDER
    )
    run_replay(
        hand_over(
            recording.messages().filter(is_backlog),
            replay.stream,
            output,
            new_checkpoint_path(spark),
        ),
        replay,
    )
    id_columns = (
        "table_name",
        "coalesce(write_id, msg_id) AS msg_id",
        "coalesce(ts_source, kind) AS series_tag",
    )
    return _union_stored_tables(output.store).selectExpr(
        *id_columns,
        "device_id",
        "event_time",
        "seq",
        "lost",
        *SENSORS,
        "rtt_ms",
        "net_ms",
        "e2e_ms",
    )


def collector_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector in dry-run mode and summarize its point log per measurement, device and series."""
    output = _new_output(spark, dry_run=True)
    backfill(Recording(spark, data_dir).messages(), output)
    return (
        output.point_log()
        .outlines()
        .groupBy(
            "measurement",
            "device_id",
            *exprs("coalesce(ts_source, kind) AS series_tag"),
        )
        .agg(
            *exprs(
                "count(*) AS points",
                "sum(size(field_names)) AS field_count",
                "min(event_time) AS first_time",
                "max(event_time) AS last_time",
            )
        )
    )


def collector_merge_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the captured messages into the recorded readings; ``origin`` marks rows as kept, inserted or replaced."""
    recording = Recording(spark, data_dir)
    output = _new_output(spark)
    existing = recording.read(READINGS)
    load_readings(existing, output.store)
    incoming = collection.readings(backfill(recording.messages(), output))
    origin_expr = "CASE WHEN NOT bool_or(is_new) THEN 'kept' WHEN bool_and(is_new) THEN 'inserted' ELSE 'replaced' END"
    origins = (
        existing.selectExpr(*READINGS.key, "false AS is_new")
        .union(incoming.selectExpr(*READINGS.key, "true AS is_new"))
        .groupBy(*READINGS.key)
        .agg(*exprs(f"{origin_expr} AS origin"))
    )
    return (
        output.store.read(READINGS)
        .drop("write_id")
        .join(origins, list(READINGS.key), "left")
    )


def collector_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming collector's running totals after processing all captured messages."""
    store = _run_partial_collection(spark, data_dir, start_counters)
    return RunningTotals(store).read()


def stream_sequence_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each accepted message's sequence status with a streaming query."""
    store = _run_partial_collection(spark, data_dir, start_sequence_verdicts)
    return store.read(SEQUENCE_STATUSES)


def stream_latency_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored reading's latency from the recorded timings with a streaming query."""
    store = _run_partial_collection(spark, data_dir, start_write_latencies)
    return _write_latencies(store)


def stream_measured_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each stored reading's latency in the streaming collector: queueing plus validation, and write time."""
    return _write_latencies(_run_live(spark, data_dir, measure=True))


def _new_output(spark: SparkSession, dry_run: bool = False) -> CollectorOutput:
    return CollectorOutput(spark, work_folder(spark, "collector"), dry_run)


def _run_partial_collection(
    spark: SparkSession, data_dir: str, start: Callable[..., StreamingQuery]
) -> Store:
    replay = Recording(spark, data_dir).message_replay()
    store = new_store(spark)
    run_replay(start(replay.stream, store, new_checkpoint_path(spark)), replay)
    return store


def _run_live(spark: SparkSession, data_dir: str, measure: bool = False) -> Store:
    """Run the streaming collector, using each micro-batch's delivery time instead of the recorded arrival times."""
    replay = Recording(spark, data_dir).message_replay()
    output = _new_output(spark)
    timing_options = {
        "measure": measure,
        "arrival_ms": lambda: F.lit(replay.delivered_ms),
    }
    run_replay(
        start_collector(
            replay.stream, output, new_checkpoint_path(spark), **timing_options
        ),
        replay,
    )
    log_totals(RunningTotals(output.store).read().first().asDict())
    return output.store


def _union_stored_tables(store: Store) -> DataFrame:
    tables = (
        store.read(spec).selectExpr(f"'{spec.name}' AS table_name", "*")
        for spec in RAW_TABLES
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def _collected_readings(store: Store) -> DataFrame:
    return store.read(READINGS).withColumnRenamed("write_id", "msg_id")


def _write_latencies(store: Store) -> DataFrame:
    latency_columns = [
        "proc_ms",
        "write_ms",
        "clock_net_ms",
        "clock_skew_ms",
        "net_ms",
        "e2e_ms",
    ]
    write_metrics = store.read(LATENCY_METRICS).filter("kind = 'write'")
    return write_metrics.select(
        "msg_id", "device_id", "seq", "event_time", *latency_columns
    )
