"""Stateful per-device message tracking in arrival order: duplicates, gaps, reboots and the latest round-trip time."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.device_memory import ABSENT, DEFAULT_SEQ_CAPACITY
from fleetgauge.operators.large_groups import LargeGroups, find_large_groups
from fleetgauge.operators.pieces import (
    SUMMARY_INPUTS,
    PRIOR_STATE_CHUNK,
    STATE_INPUTS,
    CHUNK_STATE_DDL,
    CHUNK_KEYS,
    summarise_chunk,
    follow_sorted,
    swap_sorted_notes,
    with_tracking_fields,
)
from fleetgauge.operators.routing import route_messages
from fleetgauge.operators.validation import validate_messages
from fleetgauge.runtime import checkpoint, empty_dataframe
from fleetgauge.schemas import ARRIVAL_ORDER, DEVICE_STATES, UNKNOWN_DEVICE

# Chunking a device takes about ten sequential jobs; a single task can track this many messages in the same time.
_CHUNKING_THRESHOLD = 400_000


@dataclass(frozen=True)
class CollectorSettings:
    """``group`` limits collection to that group's topics. ``remembered_seqs`` is the duplicate detection lookback."""

    group: str | None = None
    remembered_seqs: int = DEFAULT_SEQ_CAPACITY

    def __post_init__(self) -> None:
        if self.remembered_seqs < 1:
            raise ValueError(
                f"at least one sequence number must be remembered, not {self.remembered_seqs}"
            )


DEFAULT_COLLECTION = CollectorSettings()


@dataclass(frozen=True)
class TrackingResult:
    """Tracked messages and device state snapshots in one DataFrame, so that a single pass computes both."""

    rows: DataFrame

    def messages(self) -> DataFrame:
        """Return the tracked messages, as described in ``track_messages``."""
        sentinel_cols = (*STATE_INPUTS, "last_rtt_ms")
        nullif_exprs = (f"nullif({name}, {ABSENT}) AS {name}" for name in sentinel_cols)
        return self.rows.filter("note IS NULL").selectExpr(
            f"* EXCEPT (note, {', '.join(sentinel_cols)})", *nullif_exprs
        )

    def memories(self) -> DataFrame:
        """Return the final state of every device, including devices with no messages in this batch."""
        return (
            self.rows.filter("note IS NOT NULL")
            .groupBy("device_id")
            .agg(F.max_by("note", "piece").alias("memory"))
        )


def track_messages(
    messages: DataFrame,
    carry: Sequence[str] | None = None,
    settings: CollectorSettings = DEFAULT_COLLECTION,
) -> DataFrame:
    """Validate messages and add the columns that depend on each device's message history.

    Accepted telemetry gets a ``status`` (first, ok, gap, duplicate, out_of_order or restart), the number of packets
    ``lost`` before it, and ``last_rtt_ms``, the round-trip time of the device's latest preceding pong. ``carry``
    selects which other validated columns pass through the shuffle; the default is all of them.

    Each device is normally processed by a single task. Skewed devices are detected by row count and split into even
    chunks, numbered in arrival order by ``piece``, which are processed in parallel with the same result.
    """
    return _run_tracking(messages, None, carry, settings, leave_notes=False).messages()


def track_messages_with_state(
    messages: DataFrame,
    prior_states: DataFrame | None = None,
    carry: Sequence[str] | None = None,
    settings: CollectorSettings = DEFAULT_COLLECTION,
) -> TrackingResult:
    """Like ``track_messages``, but resume from ``prior_states`` and also return the updated device states."""
    return _run_tracking(messages, prior_states, carry, settings, leave_notes=True)


def _run_tracking(
    messages: DataFrame,
    prior_states: DataFrame | None,
    carry: Sequence[str] | None,
    settings: CollectorSettings,
    leave_notes: bool,
) -> TrackingResult:
    if settings.group is not None:
        messages = (
            route_messages(messages)
            .filter(F.col("group_name") == settings.group)
            .select(messages.columns)
        )
    if prior_states is None:
        prior_states = empty_dataframe(messages.sparkSession, DEVICE_STATES.types)
    capacity = settings.remembered_seqs

    def validate(df: DataFrame) -> DataFrame:
        return _select_state_inputs(
            validate_messages(df.select(messages.columns)), carry
        )

    def track_partitions(partitioned_df: DataFrame) -> DataFrame:
        track_batches = partial(
            follow_sorted, capacity=capacity, leave_notes=leave_notes
        )
        sorted_df = partitioned_df.sortWithinPartitions(*CHUNK_KEYS, *ARRIVAL_ORDER)
        return sorted_df.mapInArrow(
            track_batches, with_tracking_fields(sorted_df.schema)
        )

    def track_by_device(validated_df: DataFrame, states_df: DataFrame) -> DataFrame:
        seeded_df = validated_df.unionByName(
            states_df.withColumnRenamed("memory", "note"), allowMissingColumns=True
        )
        return track_partitions(
            seeded_df.selectExpr("*", "0 AS piece").repartition("device_id")
        )

    def track_by_chunk(
        validated_df: DataFrame, states_df: DataFrame, num_partitions: int
    ) -> DataFrame:
        range_partitioned_df = validated_df.repartitionByRange(
            num_partitions, "device_id", *ARRIVAL_ORDER
        )
        chunks_df = checkpoint(
            range_partitioned_df.selectExpr("*", "spark_partition_id() AS piece")
        )
        initial_states = (
            chunks_df.select(*SUMMARY_INPUTS)
            .repartitionById(num_partitions, "piece")
            .groupBy(*CHUNK_KEYS)
            .applyInArrow(
                lambda chunk: summarise_chunk(chunk, capacity), CHUNK_STATE_DDL
            )
            .union(states_df.selectExpr("device_id", str(PRIOR_STATE_CHUNK), "memory"))
            .repartition("device_id")
            .sortWithinPartitions(*CHUNK_KEYS)
            .mapInArrow(partial(swap_sorted_notes, capacity=capacity), CHUNK_STATE_DDL)
        )
        return track_partitions(
            chunks_df.unionByName(
                initial_states, allowMissingColumns=True
            ).repartitionById(num_partitions, "piece")
        )

    skewed_devices = find_large_groups(
        _candidate_devices(messages), ["device_id"], _CHUNKING_THRESHOLD
    )
    if skewed_devices is None:
        return TrackingResult(track_by_device(validate(messages), prior_states))
    known_regular_df, maybe_skewed_df = _split_by_topic(messages, skewed_devices)
    regular_df, skewed_df = skewed_devices.split(checkpoint(validate(maybe_skewed_df)))
    regular_states, skewed_states = skewed_devices.split(prior_states)
    tracked_regular_df = track_by_device(
        validate(known_regular_df).unionByName(regular_df), regular_states
    )
    return TrackingResult(
        tracked_regular_df.unionByName(
            track_by_chunk(skewed_df, skewed_states, skewed_devices.tasks)
        )
    )


def _split_by_topic(
    messages: DataFrame, skewed_devices: LargeGroups
) -> tuple[DataFrame, DataFrame]:
    """Split messages whose topic names a non-skewed device from the rest. Only the rest need checkpointing."""
    routed_df = route_messages(messages).selectExpr(*messages.columns, "topic_device")
    flagged_df = routed_df.join(
        skewed_devices.keys.selectExpr("device_id AS topic_device", "true AS _busy"),
        "topic_device",
        "left",
    )
    is_regular = "topic_device IS NOT NULL AND _busy IS NULL"
    return flagged_df.filter(is_regular), flagged_df.filter(f"NOT ({is_regular})")


def _select_state_inputs(
    validated_df: DataFrame, carry: Sequence[str] | None
) -> DataFrame:
    """Select the ``DeviceState`` input columns, with nulls replaced by ``ABSENT``, plus the ``carry`` columns."""
    key_cols = ["device_id", *ARRIVAL_ORDER]
    if carry is None:
        carry = validated_df.drop(
            *key_cols, *STATE_INPUTS, "payload_device", "clock_offset_ms"
        ).columns
    return validated_df.selectExpr(
        *key_cols,
        f"if(accepted, seq, {ABSENT}) AS seq",
        f"coalesce(uptime_s, {ABSENT}) AS uptime_s",
        f"coalesce(rtt_ms, {ABSENT}) AS rtt_ms",
        *carry,
    )


def _candidate_devices(messages: DataFrame) -> DataFrame:
    """Return each message's candidate device IDs. The payload is parsed only if the topic names no device."""
    payload_device_expr = "get_json_object(string(payload), '$.device_id')"
    candidates_expr = f"if(topic_device IS NULL, array('{UNKNOWN_DEVICE}', {payload_device_expr}), array(topic_device))"
    return route_messages(messages).selectExpr(
        f"explode({candidates_expr}) AS device_id"
    )
