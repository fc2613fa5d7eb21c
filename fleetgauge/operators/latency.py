"""Latency summary statistics. Only finite values are used, including negative ones caused by a fast device clock."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetgauge.functions import exprs
from fleetgauge.functions.numeric import (
    TOLERANCE,
    snap_to_zero,
    finite_or_null,
    literal,
)
from fleetgauge.functions.temporal import utc_date, window_start
from fleetgauge.operators.quantiles import exact_quantiles
from fleetgauge.runtime import checkpoint

COMPONENTS = ("rtt_ms", "net_ms", "proc_ms", "write_ms", "e2e_ms")

_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
_MEAN_AND_MAX = ("avg(ms) AS mean_ms", "max(ms) AS max_ms")


def unpivot_components(
    metrics: DataFrame,
    id_exprs: Sequence[str] = (),
    components: Sequence[str] = COMPONENTS,
) -> DataFrame:
    """Unpivot latency components to one row per finite value, with ``id_exprs``, ``component`` and ``ms``."""
    structs = ", ".join(
        f"struct('{name}' AS component, {name} AS ms)" for name in components
    )
    return metrics.selectExpr(*id_exprs, f"inline(array({structs}))").filter(
        f"{finite_or_null('ms')} IS NOT NULL"
    )


def get_end_to_end_values(metrics: DataFrame, *id_exprs: str) -> DataFrame:
    return unpivot_components(metrics, id_exprs, ["e2e_ms"])


def get_end_to_end_series(metrics: DataFrame) -> DataFrame:
    """Return each end-to-end latency with its event time and device, ordered by time."""
    values = get_end_to_end_values(metrics, "event_time", "device_id")
    return values.selectExpr("event_time", "device_id", "ms AS e2e_ms").orderBy(
        "event_time", "device_id", "e2e_ms"
    )


def value_counts(
    metrics: DataFrame, components: Sequence[str] = COMPONENTS
) -> DataFrame:
    """Eagerly compute the frequency (``copies``) of each distinct ``ms`` per ``component`` in a single pass."""
    values = unpivot_components(metrics, components=components)
    return checkpoint(
        values.groupBy("component", "ms").agg(*exprs("count(*) AS copies"))
    )


def _compute_percentiles(
    values: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    extra_aggs: Sequence[str],
    frequency: str = "1L",
) -> DataFrame:
    return exact_quantiles(
        values,
        keys,
        "ms",
        {name: _PERCENTILES[name] for name in names},
        extra_aggs,
        frequency,
    )


def summarise_fleet_latency(counts: DataFrame) -> DataFrame:
    """Summarise each latency component from the output of ``value_counts``.

    Includes the count, min, max, mean, exact percentiles and sample standard deviation.
    """
    means = counts.groupBy("component").agg(
        *exprs("sum(ms * copies) / sum(copies) AS mean")
    )
    stddev_expr = snap_to_zero(
        "sqrt(try_divide(sum(copies * pow(ms - mean, 2)), sum(copies) - 1))"
    )
    extra_aggs = [
        "min(ms) AS min_ms",
        "max(mean) AS mean_ms",
        "max(ms) AS max_ms",
        f"{stddev_expr} AS std_ms",
    ]
    with_means = counts.join(means.hint("broadcast"), "component")
    summary = _compute_percentiles(
        with_means, ["component"], list(_PERCENTILES), extra_aggs, "copies"
    )
    return summary.select(
        "component", "n", "min_ms", "mean_ms", *_PERCENTILES, "max_ms", "std_ms"
    )


def summarise_device_components(metrics: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum latency per device and component."""
    keys = ["device_id", "component"]
    breakdown = _compute_percentiles(
        unpivot_components(metrics, ["device_id"]), keys, ["p50_ms"], _MEAN_AND_MAX
    )
    return breakdown.select(*keys, "n", "mean_ms", "p50_ms", "max_ms")


def summarise_device_latency(metrics: DataFrame) -> DataFrame:
    """Return each device's end-to-end latency statistics and latest clock skew in seconds."""
    values = get_end_to_end_values(metrics, "device_id")
    latency_stats = _compute_percentiles(
        values, ["device_id"], ["p50_ms", "p95_ms"], _MEAN_AND_MAX
    )
    last_skew = f"max(struct(event_time, clock_skew_ms)) FILTER (WHERE {finite_or_null('clock_skew_ms')} IS NOT NULL)"
    clock_skews = metrics.groupBy("device_id").agg(
        *exprs(f"({last_skew}).clock_skew_ms / 1000 AS last_skew_s")
    )
    return clock_skews.join(latency_stats, "device_id", "left").selectExpr(
        "device_id",
        "coalesce(n, 0) AS n",
        "mean_ms",
        "p50_ms",
        "p95_ms",
        "max_ms",
        "last_skew_s",
    )


def summarise_latency_per_minute(metrics: DataFrame) -> DataFrame:
    """Summarise fleet-wide end-to-end latency per UTC minute."""
    values = get_end_to_end_values(
        metrics, "device_id", f"{window_start('event_time', 60)} AS minute_start"
    )
    minute_stats = _compute_percentiles(
        values, ["minute_start"], ["p50_ms", "p95_ms"], _MEAN_AND_MAX
    )
    device_counts = values.groupBy("minute_start").agg(
        *exprs("count(DISTINCT device_id) AS devices")
    )
    return minute_stats.join(device_counts, "minute_start").select(
        "minute_start", "n", "devices", "mean_ms", "p50_ms", "p95_ms", "max_ms"
    )


def compute_histogram(metrics: DataFrame, bins: int = 30) -> DataFrame:
    """Compute an equal-width histogram of end-to-end latency from min to p99. Larger values go in the last bin."""
    counts = value_counts(metrics, ["e2e_ms"])
    return compute_histogram_from_counts(counts, summarise_fleet_latency(counts), bins)


def compute_histogram_from_counts(
    counts: DataFrame, summary: DataFrame, bins: int = 30
) -> DataFrame:
    """Build the ``compute_histogram`` result from the outputs of ``value_counts`` and ``summarise_fleet_latency``."""
    values = counts.filter("component = 'e2e_ms'")
    e2e_stats = summary.filter("component = 'e2e_ms'").first()
    low, high = (e2e_stats.min_ms, e2e_stats.p99_ms) if e2e_stats else (0.0, 0.0)
    margin = 0.0 if high > low else 0.5
    origin, cap, width = map(
        literal, (low - margin, high, (high + margin - (low - margin)) / bins)
    )
    bin_expr = f"int(least(floor((least(ms, {cap}) - {origin}) / {width} + {TOLERANCE}), {bins - 1:d}))"
    all_bins = counts.sparkSession.range(bins if e2e_stats else 0).selectExpr(
        "int(id) AS bin", "0 AS n"
    )
    return (
        values.selectExpr(f"{bin_expr} AS bin", "copies AS n")
        .unionByName(all_bins)
        .groupBy("bin")
        .agg(*exprs("sum(n) AS n"))
        .selectExpr(
            "bin",
            f"{origin} + bin * {width} AS bin_lo",
            f"{origin} + (bin + 1) * {width} AS bin_hi",
            "n",
        )
    )


def approximate_percentiles(
    metrics: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each component's percentiles per UTC day and overall (``all``) in one pass using mergeable sketches."""
    values = unpivot_components(metrics, [f"string({utc_date('event_time')}) AS day"])
    levels = ", ".join(f"{level}D" for level in _PERCENTILES.values())
    sketch = f"percentile_approx(ms, array({levels}), {round(1 / rank_error)})"
    estimates = (
        f"{sketch}[{index}] AS {name}" for index, name in enumerate(_PERCENTILES)
    )
    return (
        values.selectExpr("*", "explode(array(day, 'all')) AS period")
        .groupBy("component", "period")
        .agg(
            *exprs(
                "count(*) AS n", "min(ms) AS min_ms", "max(ms) AS max_ms", *estimates
            )
        )
    )
