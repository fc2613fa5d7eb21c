"""Test forecast accuracy on held-out rows and clustering convergence."""

import json
import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel

from fleetgauge.models.climate import cluster_devices
from fleetgauge.models.forecast import examples, predict, train_forecast
from fleetgauge.queries import models
from fleetgauge.schemas import READINGS, WINDOW_LEVELS
from fleetgauge.sensors import SENSORS
from tests.support import (
    assert_same_rows,
    at,
    column,
    create_dataframe,
    read_table,
    rows_to_dicts,
)


def windows(spark, temperatures):
    rows = [
        {"device_id": "d", "window_start": at(30 * index), "temperature": value}
        for index, value in enumerate(temperatures)
    ]
    return create_dataframe(spark, WINDOW_LEVELS, rows)


def test_holds_out_latest_20_percent_per_device(spark, any_dir):
    temperatures_by_device = defaultdict(dict)
    expected = []
    for row in read_table(any_dir, WINDOW_LEVELS):
        is_finite = row["temperature"] is not None and math.isfinite(row["temperature"])
        if is_finite and (row["window_rule"], row["outlier_method"]) == ("30s", "iqr"):
            temperatures_by_device[row["device_id"]][row["window_start"]] = row[
                "temperature"
            ]
    step = timedelta(seconds=30)
    for device, temperatures in temperatures_by_device.items():
        eligible_starts = sorted(
            (
                start
                for start in temperatures
                if all(start - step * lag in temperatures for lag in range(1, 6))
            ),
            reverse=True,
        )
        expected += [
            {
                "device_id": device,
                "window_start": start,
                "actual": temperatures[start],
                "baseline": temperatures[start - step],
            }
            for start in eligible_starts[: len(eligible_starts) // 5]
        ]
    forecast_df = models.temperature_forecast(spark, any_dir)
    assert_same_rows(forecast_df.drop("predicted"), expected)
    assert all(map(math.isfinite, column(forecast_df, "predicted")))


def test_forecast_outperforms_last_value_baseline(spark, data_dir):
    rows = rows_to_dicts(models.temperature_forecast(spark, data_dir))
    model_error, baseline_error = (
        sum(abs(row[name] - row["actual"]) for row in rows)
        for name in ("predicted", "baseline")
    )
    assert model_error < baseline_error


def test_held_out_windows_do_not_leak_into_saved_model(spark, tmp_path):
    history = [20 + math.sin(index / 3) + index % 3 / 10 for index in range(105)]
    forecast, perturbed_forecast = (
        train_forecast(windows(spark, values))
        for values in (history, history[:85] + [70.0] * 20)
    )
    np.testing.assert_allclose(
        forecast.model.coefficients, perturbed_forecast.model.coefficients, atol=1e-9
    )
    forecast.save(str(tmp_path))
    loaded_model = LinearRegressionModel.load(str(tmp_path / "model"))
    assert_same_rows(
        predict(loaded_model, examples(windows(spark, history)).filter("held_out")),
        forecast.held_out,
    )
    assert spark.read.json(str(tmp_path / "errors")).first().examples == 20


@pytest.mark.parametrize(("count", "held_out"), [(0, 0), (6, 0), (30, 5)])
def test_forecast_handles_short_or_constant_series(spark, count, held_out):
    assert (
        column(train_forecast(windows(spark, [20.0] * count)).held_out, "predicted")
        == [20.0] * held_out
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 5, 6])
def test_one_cluster_per_distinct_feature_vector_up_to_k(spark, tmp_path, distinct):
    rows = [
        {"device_id": f"{temperature}-{replica}"}
        | dict.fromkeys(SENSORS, 50.0)
        | {"temperature": float(temperature)}
        for temperature in range(distinct)
        for replica in range(3)
    ]
    clusters = cluster_devices(create_dataframe(spark, READINGS, rows))
    assert set(column(clusters.devices, "cluster")) == set(range(min(distinct, 5)))
    clusters.save(str(tmp_path / "saved"))
    (saved_model,) = (
        json.loads(file.read_text()) for file in tmp_path.glob("saved/*.json")
    )
    assert (saved_model["centres"], saved_model["means"]) == (
        clusters.centres,
        clusters.means,
    )
