"""Fleet-wide reports on latency and data quality."""

from functools import partial

from pyspark.sql import DataFrame

from fleetgauge.operators import latency, quality
from fleetgauge.periods import ALL_TIME, Period
from fleetgauge.runtime import checkpoint, run_concurrently
from fleetgauge.schemas import LATENCY_METRICS, QUALITY_EVENTS, REJECTIONS
from fleetgauge.sinks.exports import write_csv
from fleetgauge.sources.tables import Source


def latency_report(
    source: Source,
    output_dir: str,
    period: Period = ALL_TIME,
    device: str | None = None,
) -> DataFrame:
    """Write the per-component summary, the histogram and the end-to-end latency time series as CSV.

    ``output_dir`` must not already contain a report. The summary is written with two decimals and returned unrounded.
    """
    metrics = source.read(LATENCY_METRICS, period, device)

    def write_small_table(df: DataFrame, name: str) -> None:
        write_csv(
            df.coalesce(1).sortWithinPartitions(df.columns[0]), f"{output_dir}/{name}"
        )

    def write_summary_and_histogram() -> DataFrame:
        counts = latency.value_counts(metrics)
        summary = checkpoint(latency.summarise_fleet_latency(counts))
        rounded_exprs = (
            f"bround({name}, 2) AS {name}" if name.endswith("_ms") else name
            for name in summary.columns
        )
        run_concurrently(
            source.spark,
            lambda: write_small_table(
                summary.selectExpr(*rounded_exprs), "latency_summary"
            ),
            lambda: write_small_table(
                latency.compute_histogram_from_counts(counts, summary),
                "latency_histogram",
            ),
        )
        return summary

    write_series = partial(
        write_csv,
        latency.get_end_to_end_series(metrics),
        f"{output_dir}/latency_end_to_end",
    )
    return run_concurrently(source.spark, write_summary_and_histogram, write_series)[0]


def quality_report(
    source: Source, period: Period = ALL_TIME, device: str | None = None
) -> DataFrame:
    """Return event counts by kind, the number of stored readings and the packet loss rate."""
    quality_events, rejections = (
        source.read(spec, period, device) for spec in (QUALITY_EVENTS, REJECTIONS)
    )
    return quality.summarize_fleet(
        source.stored_readings(period, device),
        quality.union_events(quality_events, rejections),
    )
