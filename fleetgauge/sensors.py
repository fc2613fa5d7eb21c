"""Sensor names, valid ranges and alert thresholds."""

from dataclasses import dataclass

SENSORS = ("temperature", "humidity", "distance_cm", "light_lux")

# Inclusive physical measurement ranges for the four sensors and signal strength (RSSI).
VALID_RANGE = {
    "temperature": (-40.0, 80.0),
    "humidity": (0.0, 100.0),
    "distance_cm": (2.0, 400.0),
    "light_lux": (0.0, 100000.0),
    "rssi": (-120.0, 0.0),
}

# Minimum spread for outlier bounds, in each sensor's unit, so that noise in a near-constant series is not flagged.
SPREAD_FLOOR = {
    "temperature": 0.5,
    "humidity": 1.0,
    "distance_cm": 2.0,
    "light_lux": 20.0,
}

# Alert name for each sensor that can trigger an alert.
ALERT_NAME = {
    "temperature": "too_hot",
    "humidity": "too_dry",
    "distance_cm": "too_close",
}


@dataclass(frozen=True)
class AlertThresholds:
    """Per-sensor alert thresholds. A value triggers an alert when it is strictly beyond its threshold."""

    max_temperature: float = 35.0
    min_humidity: float = 30.0
    min_distance_cm: float = 20.0

    def breached(self, sensor_expr: str, value_expr: str) -> str:
        """Build a threshold breach predicate from SQL expressions for the sensor name and value. Nulls yield false."""
        return f"""coalesce(CASE {sensor_expr}
            WHEN 'temperature' THEN {value_expr} > double('{float(self.max_temperature)}')
            WHEN 'humidity' THEN {value_expr} < double('{float(self.min_humidity)}')
            WHEN 'distance_cm' THEN {value_expr} < double('{float(self.min_distance_cm)}')
        END, false)"""


DEFAULT_THRESHOLDS = AlertThresholds()
