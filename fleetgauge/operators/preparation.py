"""The end-to-end preparation pipeline: clean, remove outliers, resample, fill gaps, add features, scale."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetgauge.functions import exprs
from fleetgauge.functions.numeric import snap_to_zero
from fleetgauge.operators.features import add_features
from fleetgauge.operators.imputation import check_fill_limit, fill_gaps
from fleetgauge.operators.outliers import (
    NAMED_RULES,
    OutlierRule,
    clean_and_flag,
    nullify_outliers,
)
from fleetgauge.operators.resampling import window_means
from fleetgauge.operators.reshaping import expand_per_sensor
from fleetgauge.operators.scaling import SCALER_AGGS, normalize
from fleetgauge.periods import rule_seconds
from fleetgauge.schemas import PREPARED_WINDOWS
from fleetgauge.sensors import SENSORS


@dataclass(frozen=True)
class PreparationSettings:
    """Settings for the preparation pipeline. Devices with fewer than ``min_rows`` input rows are skipped."""

    rule: str = "30s"
    outliers: OutlierRule = NAMED_RULES["rolling_iqr"]
    fill_limit: int = 3
    feature_rows: int = 5
    min_rows: int = 3

    def __post_init__(self) -> None:
        rule_seconds(self.rule)
        check_fill_limit(self.fill_limit)
        if self.feature_rows < 2:
            raise ValueError(
                f"features need frames of at least 2 rows, not {self.feature_rows}"
            )


# Scheduled jobs use rolling outlier bounds to adapt to level shifts. Library calls compute bounds over the whole input.
JOB_SETTINGS = PreparationSettings()
WHOLE_HISTORY_SETTINGS = PreparationSettings(
    outliers=NAMED_RULES["global_iqr"], min_rows=1
)


@dataclass(frozen=True)
class Preparation:
    """The output of the preparation pipeline.

    ``trace`` holds the windows, including incomplete ones, with processing counts for their readings. Both the
    output and the report derive from it, so materialising it is enough to scan the input only once.
    """

    trace: DataFrame
    settings: PreparationSettings

    def windows(self) -> DataFrame:
        """Return the complete windows in the schema of the processed table."""
        label_exprs = (
            f"'{self.settings.rule}' AS window_rule",
            f"'{self.settings.outliers.method}' AS outlier_method",
        )
        return (
            self.trace.filter("complete")
            .selectExpr("*", *label_exprs)
            .selectExpr(*PREPARED_WINDOWS.columns)
        )

    def report(self, bound_decimals: int | None = None) -> DataFrame:
        """Return one row per device with each stage's counts and fitted parameters, using a struct per sensor."""
        window_seconds = rule_seconds(self.settings.rule)
        window_count_expr = f"((unix_seconds(max(window_start)) - unix_seconds(min(window_start))) div {window_seconds} + 1)"
        return self.trace.groupBy("device_id").agg(
            *exprs(
                "sum(tally.rows_in) AS rows_in",
                "sum(tally.rows_in - n_samples) AS duplicates_removed",
                f"{window_count_expr} AS windows",
                f"{window_count_expr} - count_if(n_samples > 0) AS empty_windows",
                f"{window_count_expr} - count_if(complete) AS rows_dropped",
                "count_if(complete) AS rows_out",
                *(_sensor_stats_expr(sensor, bound_decimals) for sensor in SENSORS),
            )
        )

    def report_by_sensor(self) -> DataFrame:
        """Return the report flattened to one row per device and sensor."""
        report_df = self.report()
        sensor_structs = ", ".join(
            f"struct('{sensor}' AS sensor, {sensor} AS figures)" for sensor in SENSORS
        )
        device_metric_cols = report_df.drop("device_id", *SENSORS).columns
        return report_df.selectExpr("*", f"inline(array({sensor_structs}))").select(
            "device_id", "sensor", *device_metric_cols, "figures.*"
        )


def prepare_readings(
    readings_df: DataFrame, settings: PreparationSettings = WHOLE_HISTORY_SETTINGS
) -> Preparation:
    """Run the pipeline for any number of devices. Requires device_id, event_time, write_id and the sensor columns."""
    cleaned_df = nullify_outliers(clean_and_flag(readings_df, settings.outliers))
    device_window = "PARTITION BY device_id ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    means_df = (
        window_means(cleaned_df, settings.rule, also=_reading_count_exprs())
        .selectExpr("*", f"sum(tally.rows_in) OVER ({device_window}) AS _device_rows")
        .filter(f"_device_rows >= {settings.min_rows:d}")
        .drop("_device_rows")
    )
    filled_df = fill_gaps(
        means_df, settings.rule, settings.fill_limit, counts=("n_samples", "n_outliers")
    )
    # Partition on `complete` too, so incomplete windows do not affect the features and scalers of complete ones.
    series_keys = ["device_id", "complete"]
    return Preparation(
        normalize(
            add_features(filled_df, series_keys, settings.feature_rows), series_keys
        ),
        settings,
    )


def _reading_count_exprs() -> list[str]:
    sensor_aggs = expand_per_sensor(
        "count_if({s}_out_of_range) AS {s}_out_of_range",
        "count_if({s} IS NULL AND NOT {s}_is_outlier) AS {s}_missing",
        "count_if({s}_is_outlier) AS {s}_outliers",
        "min({s}_lo) AS {s}_lo",
        "max({s}_hi) AS {s}_hi",
    )
    return [
        f"{' + '.join(expand_per_sensor('count_if({s}_is_outlier)'))} AS n_outliers",
        f"struct(sum(duplicates_removed + 1) AS rows_in, {', '.join(sensor_aggs)}) AS tally",
    ]


def _sensor_stats_expr(sensor: str, bound_decimals: int | None) -> str:
    def round_bound(expr: str) -> str:
        return expr if bound_decimals is None else f"bround({expr}, {bound_decimals:d})"

    stat_exprs = [
        f"sum(tally.{sensor}_out_of_range) AS out_of_range",
        f"sum(tally.{sensor}_missing) AS missing_before",
        f"sum(tally.{sensor}_outliers) AS outliers",
        f"{round_bound(f'min(tally.{sensor}_lo)')} AS bound_lo",
        f"{round_bound(f'max(tally.{sensor}_hi)')} AS bound_hi",
        f"count_if({sensor}_imputed) AS imputed",
        *(
            f"{snap_to_zero(f'{agg}(if(complete, {sensor}, NULL))')} AS scaler_{name}"
            for name, agg in SCALER_AGGS.items()
        ),
    ]
    return f"struct({', '.join(stat_exprs)}) AS {sensor}"
