"""Models fitted on the recorded tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.models.climate import cluster_devices
from fleetgauge.models.clock_drift import fit_clock_drift
from fleetgauge.models.forecast import train_forecast
from fleetgauge.operators.routing import filter_by_routes
from fleetgauge.operators.validation import validate_messages
from fleetgauge.operators.windows import filter_by_setting
from fleetgauge.queries.recording import Recording
from fleetgauge.runtime import work_folder
from fleetgauge.schemas import WINDOW_LEVELS


def clock_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clock drift rates to identify devices whose timestamps will need to be replaced."""
    return fit_clock_drift(
        validate_messages(
            filter_by_routes(Recording(spark, data_dir).messages(), "telemetry")
        )
    )


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-window temperatures on the holdout set, and save the model and its error metrics."""
    forecast = train_forecast(
        filter_by_setting(Recording(spark, data_dir).read(WINDOW_LEVELS))
    )
    forecast.save(work_folder(spark, "forecast"))
    return forecast.held_out


def device_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into five climate clusters, and save the centroids and standardization parameters."""
    clusters = cluster_devices(Recording(spark, data_dir).cleaned())
    clusters.save(work_folder(spark, "climates"))
    return clusters.devices
