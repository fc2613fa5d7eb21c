"""Executor-side steps for tracking consecutive chunks of one device's messages in parallel.

1. Each chunk is summarised independently, and the summary is serialised into the ``note`` column.
2. A device's few summaries are scanned in order, and each is replaced with the initial state of its chunk.
3. Each chunk's messages are tracked from that initial state, and its final state is emitted in ``note``.

The ``piece`` column holds the chunk number. A typical device has a single chunk and needs only the last step.
"""

import json
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetgauge.operators.device_memory import DeviceState, RunSummary, summarise_run
from fleetgauge.schemas import ARRIVAL_ORDER

STATE_INPUTS = ("seq", "uptime_s", "rtt_ms")
CHUNK_KEYS = ("device_id", "piece")
SUMMARY_INPUTS = (*CHUNK_KEYS, *ARRIVAL_ORDER, *STATE_INPUTS)
CHUNK_STATE_DDL = "device_id string, piece int, note binary"
# Sentinel chunk number for the row that holds a device's state from before its first chunk.
PRIOR_STATE_CHUNK = -1

_TRACKING_FIELD_TYPES = {
    "status": pa.string(),
    "lost": pa.int64(),
    "last_rtt_ms": pa.int64(),
}


def with_tracking_fields(schema: StructType) -> StructType:
    """Return the message schema, made nullable, with the tracking fields appended."""
    return StructType(
        [
            *schema.toNullable(),
            *map(
                StructField,
                _TRACKING_FIELD_TYPES,
                (StringType(), LongType(), LongType()),
            ),
        ]
    )


def summarise_chunk(chunk: pa.Table, capacity: int) -> pa.Table:
    sorted_chunk = chunk.sort_by([(column, "ascending") for column in ARRIVAL_ORDER])
    summary_bytes = json.dumps(
        summarise_run(*_extract_state_inputs(sorted_chunk), capacity)
    ).encode()
    return (
        chunk.select(CHUNK_KEYS)
        .slice(0, 1)
        .append_column("note", pa.array([summary_bytes]))
    )


def swap_sorted_notes(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk's summary with its initial state. Input must be sorted by device and chunk.

    A device without a ``PRIOR_STATE_CHUNK`` row starts from an empty state.
    """
    current_device, state = None, DeviceState()
    for batch in batches:
        initial_states = []
        for device, chunk_id, serialized in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            if device != current_device:
                current_device = device
                state = DeviceState.thawed(
                    serialized if chunk_id == PRIOR_STATE_CHUNK else None, capacity
                )
            initial_states.append(
                None if chunk_id == PRIOR_STATE_CHUNK else state.frozen()
            )
            if chunk_id != PRIOR_STATE_CHUNK:
                state.skip(RunSummary(*json.loads(serialized)))
        yield batch.select(CHUNK_KEYS).append_column(
            "note", pa.array(initial_states, pa.binary())
        ).drop_null()


def follow_sorted(
    batches: Iterator[pa.RecordBatch], capacity: int, leave_notes: bool
) -> Iterator[pa.RecordBatch]:
    """Add tracking fields to messages sorted by device, chunk and arrival order.

    A row with a non-null ``note`` starts a chunk and holds its initial state. With ``leave_notes``, final states
    are emitted as well; the state of a device with no messages is passed through without being deserialised.
    Messages are streamed batch by batch, so neither a large chunk nor many small ones add overhead.
    """
    current_key, state_bytes, state, final_states, schema = None, None, None, [], None

    def finalize_chunk() -> None:
        if leave_notes and (state_bytes if state is None else not state.is_empty):
            final_states.append(
                dict(
                    zip(CHUNK_KEYS, current_key, strict=True),
                    note=state_bytes if state is None else state.frozen(),
                )
            )

    for batch in batches:
        state_rows = batch.filter(batch["note"].is_valid())
        initial_states = dict(
            zip(
                _iter_chunk_keys(state_rows),
                state_rows["note"].to_pylist(),
                strict=True,
            )
        )
        messages = batch.filter(batch["note"].is_null())
        inputs, tracking_columns, start = (
            _extract_state_inputs(messages),
            {name: [] for name in _TRACKING_FIELD_TYPES},
            0,
        )
        for chunk_key, rows in groupby(_iter_chunk_keys(batch)):
            if chunk_key != current_key:
                finalize_chunk()
                current_key, state_bytes, state = (
                    chunk_key,
                    initial_states.get(chunk_key),
                    None,
                )
            stop = start + len(list(rows)) - (chunk_key in initial_states)
            if stop == start:
                continue
            state = state or DeviceState.thawed(state_bytes, capacity)
            for name, values in state.follow(
                *(column[start:stop] for column in inputs)
            ).items():
                tracking_columns[name] += values
            start = stop
        for name, values in tracking_columns.items():
            messages = messages.append_column(
                name, pa.array(values, _TRACKING_FIELD_TYPES[name])
            )
        schema = pa.schema([field.with_nullable(True) for field in messages.schema])
        yield messages.cast(schema)
        yield pa.RecordBatch.from_pylist(final_states, schema)
        final_states.clear()
    finalize_chunk()
    if final_states:
        yield pa.RecordBatch.from_pylist(final_states, schema)


def _iter_chunk_keys(batch: pa.RecordBatch) -> Iterator[tuple[str, int]]:
    return zip(
        *(
            batch[column].to_numpy(zero_copy_only=False).tolist()
            for column in CHUNK_KEYS
        ),
        strict=True
    )


def _extract_state_inputs(messages: pa.Table | pa.RecordBatch) -> list[list[int]]:
    return [messages[column].to_numpy().tolist() for column in STATE_INPUTS]
