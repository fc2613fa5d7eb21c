"""Helpers for applying SQL templates to the four sensor columns, and for pivoting and unpivoting them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetgauge.functions import exprs
from fleetgauge.functions.numeric import finite_or_null
from fleetgauge.sensors import SENSORS


def expand_per_sensor(*templates: str) -> list[str]:
    """Expand each SQL template once per sensor, substituting the sensor's name for ``{s}``."""
    return [template.format(s=sensor) for sensor in SENSORS for template in templates]


def add_per_sensor_columns(df: DataFrame, *templates: str) -> DataFrame:
    return df.selectExpr("*", *expand_per_sensor(*templates))


def map_sensors(df: DataFrame, template: str) -> DataFrame:
    """Replace each sensor column with the result of the SQL template."""
    return df.selectExpr(
        *(
            f"{template.format(s=name)} AS {name}" if name in SENSORS else name
            for name in df.columns
        )
    )


def nullify_non_finite_sensors(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite sensor values with null."""
    return map_sensors(df, finite_or_null("{s}"))


def unpivot_sensors(
    df: DataFrame,
    id_cols: Sequence[str],
    suffixes: Sequence[str] = (),
    sensors: Sequence[str] = SENSORS,
) -> DataFrame:
    """Unpivot to one row per non-null value: ``id_cols``, ``sensor``, ``sensor_value`` and each ``<sensor>_<suffix>``."""
    field_templates = [
        "'{s}' AS sensor",
        "{s} AS sensor_value",
        *(f"{{s}}_{suffix} AS {suffix}" for suffix in suffixes),
    ]
    sensor_structs = ", ".join(
        f"struct({', '.join(field_templates)})".format(s=sensor) for sensor in sensors
    )
    return df.selectExpr(*id_cols, f"inline(array({sensor_structs}))").filter(
        "sensor_value IS NOT NULL"
    )


def pivot_sensors(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Pivot from one row per key and ``sensor`` to one row per key, with each value column as ``<sensor>_<column>``."""
    agg_templates = (
        f"max(if(sensor = '{{s}}', {column}, NULL)) AS {{s}}_{column}"
        for column in value_cols
    )
    return df.groupBy(*keys).agg(*exprs(*expand_per_sensor(*agg_templates)))
