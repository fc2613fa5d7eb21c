"""Cluster devices into environment types by their mean sensor readings."""

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from fleetgauge.functions import exprs
from fleetgauge.functions.numeric import TOLERANCE, literal
from fleetgauge.runtime import checkpoint
from fleetgauge.sensors import SENSORS

_VECTORS_PER_TASK = 200_000
_MAX_ITERATIONS = 10_000
_SEEDS = range(10)


@dataclass(frozen=True)
class ClimateClusters:
    """Device cluster assignments, with the cluster centres and standardisation parameters in sensor order."""

    devices: DataFrame
    centres: list[list[float]]
    means: list[float]
    deviations: list[float]

    def save(self, path: str) -> None:
        """Write the cluster centres and standardisation parameters to a new directory as a single JSON object."""
        self.devices.sparkSession.range(0, 1, 1, 1).selectExpr(
            f"array{SENSORS} AS sensors",
            f"{_array_literal(self.means)} AS means",
            f"{_array_literal(self.deviations)} AS deviations",
            f"CAST(array({', '.join(map(_array_literal, self.centres))}) AS ARRAY<ARRAY<DOUBLE>>) AS centres",
        ).write.json(path)


def cluster_devices(cleaned: DataFrame, num_clusters: int = 5) -> ClimateClusters:
    """Run k-means to convergence on the standardised sensor means of the devices that have all four sensors."""
    profiles = checkpoint(
        cleaned.groupBy("device_id")
        .agg(*exprs(*(f"avg({name}) AS {name}" for name in SENSORS)))
        .dropna()
    )
    stat_exprs = (
        f"array({', '.join(f'coalesce({agg_func}({name}), 0D)' for name in SENSORS)})"
        for agg_func in ("avg", "stddev_pop")
    )
    means, stddevs = profiles.selectExpr(*stat_exprs).first()
    # Round so that devices whose means differ only by floating-point summation order get identical vectors.
    z_scores = (
        (
            f"round(({sensor} - {literal(mean)}) / {literal(stddev)}, 10)"
            if stddev >= TOLERANCE
            else "0D"
        )
        for sensor, mean, stddev in zip(SENSORS, means, stddevs, strict=True)
    )
    standardised = profiles.selectExpr("*", f"array({', '.join(z_scores)}) AS features")
    centres = sorted(_fit_centres(standardised, num_clusters))
    distance_exprs = (
        f"sqrt({' + '.join(f'pow(features[{axis}] - {literal(value)}, 2)' for axis, value in enumerate(centre))})"
        for centre in centres
    )
    with_distances = standardised.selectExpr(
        "*", f"CAST(array({', '.join(distance_exprs)}) AS ARRAY<DOUBLE>) AS distances"
    )
    devices = with_distances.selectExpr(
        *profiles.columns,
        "int(array_position(distances, array_min(distances))) - 1 AS cluster",
        "array_min(distances) AS distance",
    )
    return ClimateClusters(devices, centres, means, stddevs)


def _fit_centres(standardised: DataFrame, num_clusters: int) -> list[list[float]]:
    vectors = standardised.groupBy("features").agg(
        *exprs("count(*) AS weight", "min(device_id) AS device_id")
    )
    num_vectors = vectors.count()
    if num_vectors <= num_clusters:
        return [row.features for row in vectors.collect()]
    # K-means initialisation samples by row position, so partition and sort the vectors deterministically.
    partitioned = vectors.repartition(
        math.ceil(num_vectors / _VECTORS_PER_TASK), "device_id"
    ).sortWithinPartitions("device_id")
    training = checkpoint(
        partitioned.withColumn("features", array_to_vector(partitioned["features"]))
    )
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters,
            weightCol="weight",
            initSteps=num_clusters,
            tol=TOLERANCE,
            maxIter=_MAX_ITERATIONS,
            seed=seed,
        ).fit(training)
        if len(model.clusterCenters()) == num_clusters and all(
            model.summary.clusterSizes
        ):
            return [centre.tolist() for centre in model.clusterCenters()]
    raise RuntimeError(f"k-means left a cluster empty with each of {len(_SEEDS)} seeds")


def _array_literal(values: list[float]) -> str:
    return f"array({', '.join(map(literal, values))})"
