"""Forecast a device's temperature in the next window from its previous five windows.

A single linear model is trained for the whole fleet. Its features are differences from the latest window, so it
generalises across cold and hot rooms. Each difference is included both raw and tanh-transformed, so the model can
smooth noise and still track step changes. Training minimises the Huber loss with iteratively reweighted least squares
(IRLS), so that step changes do not dominate the fit.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import finite_or_null
from fleetgauge.periods import rule_seconds
from fleetgauge.runtime import checkpoint, run_concurrently

_NUM_LAGS = 5
# The loss is linear rather than quadratic for errors above this threshold.
_HUBER_DELTA_CELSIUS = 0.1
_IRLS_ITERATIONS = 4
# Small differences are nearly collinear with their tanh, so a small ridge penalty is needed.
_RIDGE_PENALTY = 1e-5
# Round predictions well below sensor resolution so that summation order during training does not affect the output.
_DECIMALS = 8


@dataclass(frozen=True)
class Forecast:
    """The fitted model (None if there was no training data) and its predictions for the held-out windows."""

    model: LinearRegressionModel | None
    held_out: DataFrame

    def errors(self) -> DataFrame:
        """Return the mean absolute error of the model and of a naive baseline that repeats the latest temperature."""
        return self.held_out.selectExpr(
            "count(*) AS examples",
            "avg(abs(predicted - actual)) AS model_mae",
            "avg(abs(baseline - actual)) AS baseline_mae",
        )

    def save(self, path: str) -> None:
        """Write the model and its error metrics to new directories under ``path``."""
        writes = [lambda: self.errors().write.json(f"{path}/errors")]
        if self.model is not None:
            writes.append(lambda: self.model.save(f"{path}/model"))
        run_concurrently(self.held_out.sparkSession, *writes)


def examples(windows: DataFrame, rule: str = "30s") -> DataFrame:
    """Build examples from windows with five consecutive predecessors, marking each device's latest 20% ``held_out``."""
    step_micros = rule_seconds(rule) * 10**6
    grid_window = f"(PARTITION BY device_id, pmod(unix_micros(window_start), {step_micros}) ORDER BY window_start)"
    recency_window = "PARTITION BY device_id ORDER BY window_start DESC"
    lag_diffs = ", ".join(
        f"lag(temperature, {lag}) OVER {grid_window} - baseline"
        for lag in range(2, _NUM_LAGS + 1)
    )
    return (
        windows.filter(f"{finite_or_null('temperature')} IS NOT NULL")
        .repartition("device_id")
        .selectExpr("*", f"lag(temperature) OVER {grid_window} AS baseline")
        .selectExpr(
            "device_id",
            "window_start",
            "temperature AS actual",
            "baseline",
            f"array({lag_diffs}) AS history",
            f"unix_micros(window_start) - unix_micros(lag(window_start, {_NUM_LAGS}) OVER {grid_window}) AS span",
        )
        .filter(f"span = {_NUM_LAGS * step_micros}")
        .selectExpr(
            "* EXCEPT (span)",
            f"row_number() OVER ({recency_window}) <= count(*) OVER (PARTITION BY device_id) div 5 AS held_out",
        )
    )


def train_forecast(windows: DataFrame, rule: str = "30s") -> Forecast:
    """Train on each device's earlier examples and predict its held-out ones. ``windows`` must share one setting."""
    dataset = checkpoint(examples(windows, rule))
    if dataset.isEmpty():
        return Forecast(
            None,
            dataset.selectExpr("* EXCEPT (history, held_out)", "baseline AS predicted"),
        )
    label = F.expr("actual - baseline AS label")
    training = dataset.filter("NOT held_out").select(
        _feature_vector().alias("features"), label
    )
    weight = F.expr(
        f"{_HUBER_DELTA_CELSIUS}D / greatest(abs(label - prediction), {_HUBER_DELTA_CELSIUS}D)"
    )
    predictions = training.withColumn("prediction", F.lit(0.0))
    for _ in range(_IRLS_ITERATIONS):
        weighted = predictions.withColumn("weight", weight).drop("prediction")
        model = LinearRegression(
            solver="normal", weightCol="weight", regParam=_RIDGE_PENALTY
        ).fit(weighted)
        predictions = model.transform(training)
    return Forecast(model, predict(model, dataset.filter("held_out")))


def predict(model: LinearRegressionModel, df: DataFrame) -> DataFrame:
    """Predict the temperature for rows produced by ``examples``."""
    predicted_deltas = model.transform(df.withColumn("features", _feature_vector()))
    return predicted_deltas.selectExpr(
        "device_id",
        "window_start",
        "actual",
        "baseline",
        f"baseline + round(prediction, {_DECIMALS}) AS predicted",
    )


def _feature_vector() -> Column:
    return array_to_vector(
        F.expr("concat(history, transform(history, difference -> tanh(difference)))")
    )
