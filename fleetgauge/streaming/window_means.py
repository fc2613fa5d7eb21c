"""Incrementally maintain per-device window means, handling late and duplicate readings.

The streaming query is stateless. Each micro-batch is appended to a readings history table, and the affected windows
are recomputed from only the partitions that contain them. That table's retention determines the allowed lateness.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.temporal import window_start
from fleetgauge.operators.cleaning import clean_readings
from fleetgauge.operators.resampling import window_means
from fleetgauge.periods import rule_seconds
from fleetgauge.runtime import cached
from fleetgauge.schemas import AVERAGED_READINGS, TableSpec, columns_of_type
from fleetgauge.sensors import SENSORS
from fleetgauge.sinks.store import Store, Table
from fleetgauge.streaming.batches import start_foreach_batch

WINDOW_MEANS = TableSpec(
    "window_means",
    {"device_id": "string", "window_start": "timestamp"}
    | columns_of_type("double", *SENSORS)
    | {"n_samples": "bigint"},
    key=("device_id", "window_start"),
    time="window_start",
)


def start_window_means(
    readings: DataFrame, store: Store, progress: str, rule: str = "30s"
) -> StreamingQuery:
    """Upsert the windows affected by each batch. Deduplicate by device and time, keeping the lowest ``write_id``."""
    rule_seconds(rule)
    tables = store.table(AVERAGED_READINGS), store.table(WINDOW_MEANS)
    return start_foreach_batch(
        readings, progress, partial(_process_batch, *tables, rule), tables=tables
    )


def _process_batch(
    seen: Table, means: Table, rule: str, batch: DataFrame, load: str
) -> None:
    window_seconds = rule_seconds(rule)
    window_start_expr = f"{window_start('event_time', window_seconds)} AS first"
    seen.append(batch, load)
    with cached(
        batch.selectExpr("device_id", window_start_expr).distinct()
    ) as windows_df:
        last_second_expr = (
            f"timestamp_seconds(unix_seconds(first) + {window_seconds - 1}) AS last"
        )
        history_df = seen.read_spans(windows_df.selectExpr("*", last_second_expr))
        affected_df = history_df.selectExpr("*", window_start_expr).join(
            windows_df, ["device_id", "first"], "left_semi"
        )
        means.upsert(window_means(clean_readings(affected_df), rule))
