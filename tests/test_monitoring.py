"""Test approximation error bounds, configuration and edge cases for the monitoring views."""

from collections import defaultdict

import numpy as np
import pytest

from fleetgauge.operators import latency, quality, series, windows
from fleetgauge.operators.ranking import add_global_row_number
from fleetgauge.periods import Period
from fleetgauge.plans.dashboard import Dashboard
from fleetgauge.plans.reports import latency_report
from fleetgauge.queries import monitoring
from fleetgauge.queries import series as series_queries
from fleetgauge.schemas import (
    FIELD_VALUES,
    LATENCY_METRICS,
    QUALITY_EVENTS,
    READINGS,
    WINDOW_LEVELS,
)
from fleetgauge.sensors import AlertThresholds
from fleetgauge.sources.tables import ParquetFolder
from tests.plain_collector import number
from tests.support import (
    assert_same_rows,
    at,
    column,
    create_dataframe,
    read_table,
    rows_to_dicts,
    write_table,
)


def group_by_period(rows):
    rows_by_period = defaultdict(list)
    for row in rows:
        for period in ("all", row["event_time"].date().isoformat()):
            rows_by_period[period].append(row)
    return rows_by_period


def test_approx_percentiles_are_within_rank_error_bound(spark, any_dir):
    estimates = {
        (row["period"], row["component"]): row
        for row in rows_to_dicts(monitoring.approx_latency_percentiles(spark, any_dir))
    }
    for period, rows in group_by_period(read_table(any_dir, LATENCY_METRICS)).items():
        for component in latency.COMPONENTS:
            values = np.array(
                [row[component] for row in rows if number(row[component]) is not None]
            )
            if len(values):
                actual = estimates.pop((period, component))
                assert (actual["n"], actual["min_ms"], actual["max_ms"]) == (
                    len(values),
                    values.min(),
                    values.max(),
                )
                for name, quantile in (
                    ("p50_ms", 0.5),
                    ("p95_ms", 0.95),
                    ("p99_ms", 0.99),
                ):
                    assert (values < actual[name]).sum() <= (quantile + 0.002) * len(
                        values
                    ) + 1
                    assert (values <= actual[name]).sum() >= (quantile - 0.002) * len(
                        values
                    ) - 1
    assert not estimates


def test_approx_cardinalities_are_within_five_percent(spark, any_dir):
    estimates = {
        (row["period"], row["measurement"]): row
        for row in rows_to_dicts(
            series_queries.approx_series_cardinality(spark, any_dir)
        )
    }
    keys_by_metric = {
        "devices": [],
        "series": ["series_tag", "field_name"],
        "points": ["series_tag", "event_time"],
    }
    for period, rows in group_by_period(read_table(any_dir, FIELD_VALUES)).items():
        for measurement in {row["measurement"] for row in rows}:
            measurement_rows, actual = [
                row for row in rows if row["measurement"] == measurement
            ], estimates.pop((period, measurement))
            assert actual["n_rows"] == len(measurement_rows)
            for metric, keys in keys_by_metric.items():
                exact_count = len(
                    {
                        (row["device_id"], *(row[key] for key in keys))
                        for row in measurement_rows
                    }
                )
                assert actual[metric] == pytest.approx(exact_count, rel=0.05)
    assert not estimates


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_global_row_numbers_are_consecutive(spark, size):
    numbered_df = add_global_row_number(
        spark.range(size).selectExpr("-id AS key"), ["key"], "position"
    )
    assert numbered_df.filter(f"position = key + {size}").count() == size


def test_histogram_handles_all_nulls_and_constant_values_with_outlier(spark):
    assert latency.compute_histogram(
        create_dataframe(spark, LATENCY_METRICS, [{"rtt_ms": 1.0}])
    ).isEmpty()
    bins_df = latency.compute_histogram(
        create_dataframe(
            spark, LATENCY_METRICS, [{"e2e_ms": 0.1}] * 200 + [{"e2e_ms": 9.0}]
        )
    )
    assert column(bins_df, "n", "bin") == [0] * 15 + [201] + [0] * 14
    assert (
        min(column(bins_df, "bin_lo")),
        max(column(bins_df, "bin_hi")),
    ) == pytest.approx((-0.4, 0.6))


def test_latency_report_writes_expected_csv_files(spark, tmp_path):
    rows = [
        {"device_id": device, "event_time": at(-second), "e2e_ms": second / 3}
        for device in "ab"
        for second in range(9)
    ]
    source = ParquetFolder(spark, write_table(tmp_path, LATENCY_METRICS, rows))
    latency_report(source, str(tmp_path), Period(at(-2)), "a")

    def read_data_lines(name):
        return [
            line
            for file in sorted(tmp_path.glob(f"{name}/*.csv"))
            for line in file.read_text().splitlines()[1:]
        ]

    assert read_data_lines("latency_summary") == [
        "e2e_ms,3,0.0,0.33,0.33,0.63,0.66,0.67,0.33"
    ]
    assert [line.split(",")[0] for line in read_data_lines("latency_histogram")] == [
        str(index) for index in range(30)
    ]
    assert [
        float(line.split(",")[2]) for line in read_data_lines("latency_end_to_end")
    ] == [2 / 3, 1 / 3, 0]


def test_nearest_window_join_prefers_later_on_tie_within_five_minutes(spark):
    levels_df = create_dataframe(
        spark,
        WINDOW_LEVELS,
        [
            {"device_id": "d", "window_start": at(second), "humidity": 0.0}
            for second in (0, 30)
        ],
    )
    seconds = [-300.001, -300, 14.999, 15, 330, 330.001]
    readings_df = create_dataframe(
        spark,
        READINGS,
        [
            {"device_id": "d", "event_time": at(second), "humidity": 4.1}
            for second in seconds
        ],
    )
    matches = {
        row["event_time"]: row["window_start"]
        for row in rows_to_dicts(windows.find_window_deviations(readings_df, levels_df))
    }
    assert matches == {
        at(-300): at(0),
        at(14.999): at(0),
        at(15): at(30),
        at(330): at(30),
    }


def test_high_cardinality_unknown_device_events_are_counted_for_every_device(spark):
    events_df = create_dataframe(
        spark,
        QUALITY_EVENTS,
        [{"device_id": "unknown", "kind": f"status_{index}"} for index in range(2500)],
    )
    counts_df = quality.count_by_device_and_kind(
        create_dataframe(spark, READINGS, [{"device_id": name} for name in "abc"]),
        events_df,
    )
    assert (
        column(counts_df.groupBy("device_id", "occurrences").count(), "count")
        == [2500] * 3
    )


def test_dashboard_settings(spark, odd_dir):
    source = ParquetFolder(spark, odd_dir)
    dashboard = Dashboard(
        source,
        Period(stop=at(11)),
        "few-5",
        at(160),
        AlertThresholds(max_temperature=60),
    )
    (state,) = rows_to_dicts(dashboard.realtime())
    assert (
        state["age_text"],
        state["online"],
        state["temperature"],
        state["too_hot"],
    ) == ("2 min", False, 60.0, False)
    assert_same_rows(
        Dashboard(source, device="room-1").quality(),
        Dashboard(source).quality().filter("device_id = 'room-1'"),
    )


def test_unpivot_and_pivot_round_trip(spark):
    rows = [
        {
            "device_id": "d",
            "ts_source": "device",
            "event_time": at(0),
            "seq": 7,
            "humidity": 50.0,
        }
    ]
    points_df = series.drop_empty_columns(
        series.pivot_to_points(
            series.to_field_values(create_dataframe(spark, READINGS, rows), READINGS)
        )
    )
    point_key = {
        "device_id": "d",
        "measurement": "sensor_raw",
        "series_tag": "device",
        "event_time": at(0),
    }
    assert rows_to_dicts(points_df) == [point_key | {"seq": 7.0, "humidity": 50.0}]


def test_downsampling_settings(spark):
    values_df = create_dataframe(
        spark,
        FIELD_VALUES,
        [{"event_time": at(second), "field_value": 1.0} for second in (0, 59, 180)],
    )
    assert column(
        series.downsample(values_df, "1min", "start", empty_windows=False),
        "window_start",
    ) == [at(0), at(180)]
    assert column(series.downsample(values_df, "1min"), "n", "window_stop") == [
        2,
        0,
        0,
        1,
    ]
    with pytest.raises(ValueError, match="label"):
        series.downsample(values_df, label="middle")


def test_series_query_filters(spark, data_dir):
    assert series_queries.device_hour_lookup(spark, data_dir, "RIG-01").isEmpty()
    all_points_df = series_queries.pivot_points(spark, data_dir)
    cutoff_micros = all_points_df.selectExpr(
        "unix_micros(max(event_time)) - 1800000000"
    ).first()[0]
    expected_df = all_points_df.filter(
        f"measurement = 'sensor_raw' AND device_id = 'rig-01' AND unix_micros(event_time) >= {cutoff_micros}"
    )
    assert_same_rows(
        series_queries.pivot_points(spark, data_dir, "sensor_raw", "rig-01", "30m"),
        expected_df,
    )
