"""Query tests on a small synthetic fleet, with hand-computed expected results that do not depend on SQL."""

import math
from statistics import pstdev

import pytest

from fleetgauge.queries.catalog import all_queries
from fleetgauge.schemas import (
    FIELD_VALUES,
    LATENCY_METRICS,
    MESSAGES,
    QUALITY_EVENTS,
    READINGS,
    REJECTIONS,
    WINDOW_LEVELS,
)
from tests.support import assert_same_rows, at, write_table

HOUR, DAY = 3600, 86400


def rows(column_names, *values, **common_fields):
    return [
        dict(zip(column_names.split(), row, strict=True)) | common_fields
        for row in values
    ]


# Device "a" overheats twice and goes offline once, "b" has a duplicate first reading, and "old" last reported two days ago.
FLEET = [
    (
        READINGS,
        rows(
            "write_id device_id event_time temperature rssi",
            (0, "old", at(-2 * DAY), 5.0, None),
            (1, "a", at(0), 30.0, -55.0),
            (2, "a", at(10), 36.0, -58.0),
            (3, "a", at(20), 99.0, -71.0),
            (4, "a", at(30), 38.0, -72.0),
            (5, "a", at(60), 34.0, -50.0),
            (6, "a", at(70), 37.0, 5.0),
            (7, "b", at(0), 10.0, None),
            (8, "b", at(0), 12.0, None),
            (9, "b", at(40), math.nan, None),
            group_name="g",
            ts_source="device",
            seq=1,
        ),
    ),
    (
        QUALITY_EVENTS,
        rows(
            "device_id kind event_time lost",
            ("a", "status_online", at(0), None),
            ("a", "gap", at(15), 2),
            ("a", "status_offline", at(30), None),
            ("a", "gap", at(59), 6),
            ("a", "status_online", at(60), None),
            ("b", "duplicate", at(300), None),
            event_count=1,
        ),
    ),
    (
        REJECTIONS,
        rows(
            "device_id kind event_time event_count",
            ("unknown", "invalid_json", at(20), 1),
        ),
    ),
    (
        LATENCY_METRICS,
        rows(
            "device_id kind event_time e2e_ms rtt_ms clock_skew_ms",
            ("a", "write", at(0), 10.0, None, 90_000.0),
            ("a", "write", at(10), 30.0, None, 45_000.0),
            ("a", "write", at(60), 110.0, None, None),
            ("b", "rtt", at(5), math.inf, 8.0, None),
        ),
    ),
    (
        WINDOW_LEVELS,
        rows(
            "device_id window_start temperature humidity n_samples n_outliers",
            ("a", at(-90), 20.0, 100.0, 6, 1),
            ("a", at(-60), 40.0, None, 5, 0),
            ("a", at(-30), None, None, 0, 0),
            ("a", at(0), 30.0, None, 6, 2),
            ("b", at(-30), 7.0, None, 1, 0),
            window_rule="30s",
            outlier_method="iqr",
        ),
    ),
    (
        FIELD_VALUES,
        rows(
            "device_id field_name event_time field_value",
            ("rig-01", "seq", at(-1), 1.0),
            ("rig-01", "seq", at(0), 2.0),
            ("rig-01", "seq", at(0), 2.0),
            ("rig-01", "rssi", at(0), -60.0),
            ("rig-01", "seq", at(HOUR), 3.0),
            ("RIG-01", "seq", at(DAY), 9.0),
            measurement="sensor_raw",
            series_tag="device",
        ),
    ),
    (
        MESSAGES,
        rows(
            "msg_id topic payload recv_ms",
            (1, "site/iot/g/a/telemetry", b"{}", 7),
            (2, "site/iot/h/a/telemetry", b"[1]", 5),
            (3, "site/iot/g//status", b"online", 9),
            (4, "site/iot/g/a/Pong", b"", 11),
        ),
    ),
]

CLEAN_A = {0: 30.0, 10: 36.0, 30: 38.0, 60: 34.0, 70: 37.0}
STORED_STDDEV = pstdev([20, 40, 30])


def test_outlier_methods_agree_on_spike_and_differ_on_step_change(spark, tmp_path):
    """The ten post-step readings exceed the global IQR bounds but stay within the 3-sigma and rolling bounds."""
    values = [20.0] * 20 + [70.0] + [20.0] * 29 + [25.0] * 10
    readings = rows(
        "write_id event_time temperature",
        *((n, at(n), v) for n, v in enumerate(values)),
        device_id="d",
    )
    result_df = all_queries()["outlier_method_agreement"](
        spark, write_table(tmp_path, READINGS, readings)
    )
    expected = [
        (False, False, False, False, 49),
        (True, True, True, True, 1),
        (True, False, False, False, 10),
    ]
    column_names = "global_iqr global_zscore rolling_iqr hampel n_values"
    assert_same_rows(
        result_df, rows(column_names, *expected, sensor="temperature", devices=1)
    )
