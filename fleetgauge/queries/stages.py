"""Queries for individual preprocessing stages, and analyses for tuning their settings."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import outliers, resampling
from fleetgauge.operators.clipping import clip_until_stable
from fleetgauge.operators.features import add_features
from fleetgauge.operators.imputation import impute
from fleetgauge.operators.reshaping import nullify_non_finite_sensors, unpivot_sensors
from fleetgauge.operators.scaling import apply_scalers, fit_scalers, normalize
from fleetgauge.operators.windows import filter_by_setting
from fleetgauge.queries.recording import Recording
from fleetgauge.runtime import work_folder
from fleetgauge.schemas import (
    FEATURE_COLUMNS,
    READINGS,
    SCALED_COLUMNS,
    WINDOW_LEVELS,
    WINDOW_SERIES_KEYS,
)
from fleetgauge.sensors import SENSORS


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by device and time and remove out-of-range values, with per-row counts of both."""
    out_of_range_expr = " + ".join(f"int({sensor}_out_of_range)" for sensor in SENSORS)
    cleaned = Recording(spark, data_dir).cleaned()
    return cleaned.selectExpr(
        "device_id",
        "event_time",
        "write_id",
        *SENSORS,
        f"{out_of_range_expr} AS out_of_range",
        "duplicates_removed",
    )


def outliers_global_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers using IQR fences computed over each device's full history."""
    return _classify_outliers(spark, data_dir, "global_iqr")


def outliers_global_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag values more than three standard deviations from their device's overall mean."""
    return _classify_outliers(spark, data_dir, "global_zscore")


def outliers_rolling_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers using IQR fences over a centered window of 15 readings."""
    return _classify_outliers(spark, data_dir, "rolling_iqr")


def outliers_hampel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers using the median and median absolute deviation over a centered window of 15 readings."""
    return _classify_outliers(spark, data_dir, "hampel")


def outlier_method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the four outlier detection methods on the same readings, per sensor."""
    return outliers.compare_outlier_methods(Recording(spark, data_dir).read(READINGS))


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate full-history IQR fences and outlier counts per device and sensor."""
    return outliers.approximate_iqr_fences(Recording(spark, data_dir).cleaned())


def iterative_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three-sigma clipping to each series until no more outliers are found."""
    return clip_until_stable(Recording(spark, data_dir).cleaned())


def resample_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's readings to 30-second means, including empty windows between readings."""
    return resampling.resample(Recording(spark, data_dir).cleaned())


def multi_rule_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means at all four standard window sizes to support charts at any zoom level."""
    return resampling.roll_up(Recording(spark, data_dir).cleaned())


def impute_windows(spark: SparkSession, data_dir: str, rule: str = "30s") -> DataFrame:
    """Impute short gaps and return the complete windows, with imputed values flagged."""
    return impute(
        resampling.window_means(Recording(spark, data_dir).cleaned(), rule), rule
    )


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, rolling standard deviation, delta and dew point for the stored windows."""
    return add_features(
        _read_stored_windows(spark, data_dir), WINDOW_SERIES_KEYS
    ).selectExpr(*WINDOW_LEVELS.key, *FEATURE_COLUMNS)


def normalize_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply min-max and z-score scaling to the stored windows, and save the fitted parameters."""
    windows = _read_stored_windows(spark, data_dir)
    _save_and_reload(fit_scalers(windows, WINDOW_SERIES_KEYS))
    return normalize(windows, WINDOW_SERIES_KEYS).selectExpr(
        *WINDOW_LEVELS.key, *SCALED_COLUMNS
    )


def scaler_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scalers on each device's processed history, save them and apply them to the cleaned readings."""
    scalers = _save_and_reload(
        fit_scalers(
            filter_by_setting(_read_stored_windows(spark, data_dir)), ["device_id"]
        )
    )
    scaled = apply_scalers(Recording(spark, data_dir).cleaned(), scalers)
    return unpivot_sensors(scaled, ["device_id", "event_time"], ["minmax", "z"])


def _classify_outliers(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    readings = Recording(spark, data_dir).read(READINGS)
    return outliers.unpivot_outlier_flags(
        outliers.clean_and_flag(readings, outliers.NAMED_RULES[rule])
    )


def _read_stored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_non_finite_sensors(Recording(spark, data_dir).read(WINDOW_LEVELS))


def _save_and_reload(scalers: DataFrame) -> DataFrame:
    """Write the scalers to Parquet and read them back."""
    path = work_folder(scalers.sparkSession, "scalers")
    scalers.write.parquet(path)
    return scalers.sparkSession.read.schema(scalers.schema).parquet(path)
