"""Data quality metrics: event counts and packet loss, per device and fleet-wide."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import exprs
from fleetgauge.functions.numeric import MAX_BIGINT, in_range, loss_percent, total
from fleetgauge.functions.temporal import window_start
from fleetgauge.operators.latency import get_end_to_end_values
from fleetgauge.operators.quantiles import exact_quantiles
from fleetgauge.operators.ranking import add_global_row_number
from fleetgauge.operators.slices import SLICE_COLUMN, with_slice
from fleetgauge.periods import rule_seconds
from fleetgauge.runtime import checkpoint
from fleetgauge.schemas import ARRIVAL_ORDER, QUALITY_EVENTS, REJECTIONS, UNKNOWN_DEVICE

# Event kinds that relate to accepted messages or connections. Every other kind counts as a rejection.
QUALITY_EVENT_KINDS = (
    "duplicate",
    "gap",
    "restart",
    "out_of_order",
    "field_dropped",
    "status_online",
    "status_offline",
)

_LOST_AGG = f"{total('lost')} AS lost"
_EVENT_AGGS = ("count(*) AS occurrences", _LOST_AGG)
_LOSS_PCT = f"{loss_percent('stored', 'lost')} AS loss_pct"
_KINDS_PER_BLOCK = 1000


def union_events(quality_events_df: DataFrame, rejections_df: DataFrame) -> DataFrame:
    """Union both event tables, with the source table's name as ``measurement``. Supports streaming input."""
    common_cols = ("device_id", "kind", "event_time", "event_count")
    tagged_quality_df = quality_events_df.selectExpr(
        f"'{QUALITY_EVENTS.name}' AS measurement", *common_cols, "lost"
    )
    tagged_rejections_df = rejections_df.selectExpr(
        f"'{REJECTIONS.name}' AS measurement", *common_cols
    )
    return tagged_quality_df.unionByName(tagged_rejections_df, allowMissingColumns=True)


def build_event_feed(events_df: DataFrame) -> DataFrame:
    """Number the events in time order as ``feed_position``."""
    sort_cols = [
        "event_time",
        "measurement",
        "device_id",
        "kind",
        "event_count",
        "lost",
    ]
    # Also sort on the input partition ID, so that many identical events can be spread over several tasks.
    numbered_df = add_global_row_number(
        events_df.withColumn("_split", F.spark_partition_id()),
        [*sort_cols, "_split"],
        "feed_position",
    )
    return numbered_df.select("feed_position", *events_df.columns)


def count_events_per_window(events_df: DataFrame, rule: str = "5min") -> DataFrame:
    """Aggregate fleet-wide occurrences, event counts and lost packets per window and kind. Supports streaming input."""
    start_expr = f"{window_start('event_time', rule_seconds(rule))} AS window_start"
    return events_df.groupBy(*exprs(start_expr), "measurement", "kind").agg(
        *exprs(
            "count(*) AS occurrences",
            *(f"{total(name)} AS {name}" for name in ("event_count", "lost")),
        )
    )


def summarize_fleet(readings_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Rank event kinds by frequency, adding the fleet's stored reading count and packet loss to each row."""
    kind_counts_df = events_df.groupBy("kind").agg(*exprs(*_EVENT_AGGS))
    ranked_df = add_global_row_number(
        kind_counts_df, [F.desc("occurrences"), "kind"], "kind_rank"
    )
    return ranked_df.select(
        "kind",
        "occurrences",
        "kind_rank",
        readings_df.selectExpr("count(*)").scalar().alias("stored"),
        ranked_df.selectExpr(total("lost")).scalar().alias("lost"),
    ).selectExpr("*", _LOSS_PCT)


def summarize_devices(readings_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Count stored readings, lost packets, duplicates and rejections per device.

    Events from an unknown device count towards every device.
    """
    metric_aggs = {
        "lost": total("lost"),
        "duplicates": "count_if(kind = 'duplicate')",
        "rejected": f"count_if(kind NOT IN {QUALITY_EVENT_KINDS})",
    }
    metrics_struct = (
        f"struct({', '.join(f'{sql} AS {name}' for name, sql in metric_aggs.items())})"
    )
    known_df, unknown_df = _split_known_and_unknown_devices(events_df)
    devices_df = readings_df.groupBy("device_id").agg(*exprs("count(*) AS stored"))
    subtotals_df = (
        devices_df.join(
            known_df.groupBy("device_id").agg(*exprs(f"{metrics_struct} AS own")),
            "device_id",
            "left",
        )
        .withColumn("shared", unknown_df.selectExpr(metrics_struct).scalar())
        .selectExpr("device_id", "stored", "inline(array(own, shared))")
    )
    return (
        subtotals_df.groupBy("device_id", "stored")
        .agg(*exprs(*(f"{total(name)} AS {name}" for name in metric_aggs)))
        .selectExpr("device_id", "stored", "lost", _LOSS_PCT, "duplicates", "rejected")
    )


def count_by_device_and_kind(readings_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Count occurrences and lost packets per event kind for every device with readings.

    Events from an unknown device count towards every device, so their kinds are cross joined with the devices.
    Those kinds are aggregated once and hashed into blocks; a single block is small enough to broadcast. Each device's
    own counts for them are joined first, so the cross product comes last and is never shuffled.
    """
    devices_df = readings_df.select("device_id").distinct()
    known_df, unknown_df = _split_known_and_unknown_devices(events_df)
    device_counts_df = known_df.groupBy("device_id", "kind").agg(*exprs(*_EVENT_AGGS))
    unknown_counts_df = checkpoint(unknown_df.groupBy("kind").agg(*exprs(*_EVENT_AGGS)))
    num_blocks = max(1, math.ceil(unknown_counts_df.count() / _KINDS_PER_BLOCK))
    unknown_counts_df = unknown_counts_df.selectExpr(
        "*", f"pmod(hash(kind), {num_blocks}) AS _block"
    )
    unknown_counts_df = (
        F.broadcast(unknown_counts_df) if num_blocks == 1 else unknown_counts_df
    )
    device_count_maps_df = (
        device_counts_df.join(unknown_counts_df.select("kind", "_block"), "kind")
        .groupBy("device_id", "_block")
        .agg(
            *exprs(
                "map_from_entries(collect_list(struct(kind, struct(occurrences, lost)))) AS _own"
            )
        )
    )
    combined_counts_df = (
        devices_df.selectExpr("*", f"explode(sequence(0, {num_blocks - 1})) AS _block")
        .join(device_count_maps_df, ["device_id", "_block"], "left")
        .join(unknown_counts_df, "_block")
        .selectExpr(
            "device_id",
            "kind",
            "occurrences + coalesce(_own[kind].occurrences, 0) AS occurrences",
            f"coalesce(try_add(lost, coalesce(_own[kind].lost, 0)), {MAX_BIGINT}) AS lost",
        )
    )
    return combined_counts_df.unionByName(
        device_counts_df.join(unknown_counts_df, "kind", "left_anti").join(
            devices_df, "device_id", "left_semi"
        )
    )


def _split_known_and_unknown_devices(
    events_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    return events_df.filter(f"device_id <> '{UNKNOWN_DEVICE}'"), events_df.filter(
        f"device_id = '{UNKNOWN_DEVICE}'"
    )


def hourly_health(
    readings_df: DataFrame,
    quality_events_df: DataFrame,
    rejections_df: DataFrame,
    metrics_df: DataFrame,
) -> DataFrame:
    """Compute volume, loss, duplicates, restarts, rejections and p95 latency per device and UTC hour."""
    keys = ["device_id", "hour_start"]
    key_exprs = ("device_id", f"{window_start('event_time', 3600)} AS hour_start")
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            readings_df.selectExpr(*key_exprs, "true AS is_reading"),
            quality_events_df.selectExpr(*key_exprs, "kind", "lost"),
            rejections_df.selectExpr(*key_exprs, "true AS is_refusal"),
            metrics_df.selectExpr(*key_exprs),
        ],
    )
    counts_df = combined_df.groupBy(*keys).agg(
        *exprs(
            "count(is_reading) AS stored",
            _LOST_AGG,
            "count_if(kind = 'duplicate') AS duplicates",
            "count_if(kind = 'restart') AS restarts",
            "count(is_refusal) AS rejected",
        )
    )
    p95_latency_df = exact_quantiles(
        get_end_to_end_values(metrics_df, *key_exprs), keys, "ms", {"e2e_p95_ms": 0.95}
    ).drop("n")
    return counts_df.selectExpr("*", _LOSS_PCT).join(p95_latency_df, keys, "left")


def loss_by_signal(readings_df: DataFrame, quality_events_df: DataFrame) -> DataFrame:
    """Compute packet loss per 10 dBm RSSI band.

    Each gap is attributed to the band that its device last reported at or before it. Bands are first forward-filled
    within time slices, giving one aggregate row per slice and band, plus one for gaps before the slice's first
    reading. A second forward fill over these few rows assigns a band to those gaps too.
    """
    device_time_keys = ["device_id", "event_time"]
    sum_aggs = exprs(
        *(f"{total(name)} AS {name}" for name in ("readings", "gaps", "lost"))
    )

    def forward_fill_band(df: DataFrame, window_spec: str) -> DataFrame:
        band_expr = f"last(rssi_band, true) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS rssi_band"
        return df.selectExpr("* EXCEPT (rssi_band)", band_expr)

    banded_df = readings_df.filter(in_range("rssi")).selectExpr(
        *device_time_keys,
        "write_id",
        "int(floor(rssi / 10) * 10) AS rssi_band",
        "1 AS readings",
    )
    gaps_df = (
        quality_events_df.filter("kind = 'gap'")
        .groupBy(*device_time_keys)
        .agg(*exprs("count(*) AS gaps", _LOST_AGG))
    )
    timeline_df = with_slice(banded_df.unionByName(gaps_df, allowMissingColumns=True))
    slice_totals_df = (
        forward_fill_band(
            timeline_df,
            f"PARTITION BY device_id, {SLICE_COLUMN} ORDER BY event_time, write_id NULLS LAST",
        )
        .groupBy("device_id", SLICE_COLUMN, "rssi_band")
        .agg(*sum_aggs, *exprs("max(struct(event_time, write_id)) AS last_row"))
    )
    return (
        forward_fill_band(slice_totals_df, "PARTITION BY device_id ORDER BY last_row")
        .filter("rssi_band IS NOT NULL")
        .groupBy("rssi_band")
        .agg(*sum_aggs)
        .selectExpr("*", f"{loss_percent('readings', 'lost')} AS loss_pct")
    )


def loss_by_boot(tracked_df: DataFrame) -> DataFrame:
    """Count, per device and boot, packets reported lost when gaps were detected and packets that never arrived."""
    chunk_keys = ["device_id", "piece"]
    accepted_df = checkpoint(
        tracked_df.filter("status IS NOT NULL").select(
            *chunk_keys, *ARRIVAL_ORDER, "seq", "status", "lost"
        )
    )
    boot_count_expr = "count_if(status IN ('first', 'restart'))"
    boot_offsets_df = (
        accepted_df.groupBy(*chunk_keys)
        .agg(*exprs(f"{boot_count_expr} AS boots"))
        .selectExpr(
            *chunk_keys,
            "sum(boots) OVER (PARTITION BY device_id ORDER BY piece) - boots AS earlier_boots",
        )
    )
    chunk_window = f"(PARTITION BY {', '.join(chunk_keys)} ORDER BY {', '.join(ARRIVAL_ORDER)} ROWS UNBOUNDED PRECEDING)"
    return (
        accepted_df.join(boot_offsets_df, chunk_keys)
        .selectExpr(
            "*", f"earlier_boots + {boot_count_expr} OVER {chunk_window} AS boot_no"
        )
        .groupBy("device_id", "boot_no")
        .agg(
            *exprs(
                "min(recv_ms) AS first_recv_ms",
                "count(*) AS messages",
                "count_if(status = 'duplicate') AS duplicates",
                "min(seq) AS min_seq",
                "max(seq) AS max_seq",
                f"{total('lost')} AS reported_lost",
                "max(seq) - min(seq) - (count(DISTINCT seq) - 1) AS never_arrived",
            )
        )
    )
