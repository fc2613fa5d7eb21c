"""Tests for the data preparation stages and the preprocessing job."""

import csv
import json
from collections import defaultdict
from contextlib import nullcontext
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from fleetgauge.operators.cleaning import clean_readings
from fleetgauge.operators.imputation import fill_gaps
from fleetgauge.operators.outliers import NAMED_RULES, OutlierRule, clean_and_flag
from fleetgauge.operators.preparation import (
    JOB_SETTINGS,
    PreparationSettings,
    prepare_readings,
)
from fleetgauge.operators.resampling import resample, window_means
from fleetgauge.operators.scaling import normalize
from fleetgauge.periods import Period
from fleetgauge.plans.preprocess import preprocess
from fleetgauge.queries import stages
from fleetgauge.queries.definitions import load_definitions
from fleetgauge.schemas import (
    CSV_FILES,
    MESSAGES,
    POINT_LOG_LINES,
    PREPARED_WINDOWS,
    READINGS,
    WINDOW_LEVELS,
)
from fleetgauge.sensors import SENSORS
from fleetgauge.sinks.exports import CsvExport
from fleetgauge.sources.tables import ParquetFolder
from tests import plain_collector, plain_readers
from tests.support import (
    assert_same_rows,
    at,
    column,
    create_dataframe,
    read_table,
    rows_to_dicts,
    run_sql,
    force_large_group_paths,
    write_table,
)

SPIKES = [41, 133]


def make_series(values, step=5, device="d"):
    return [
        {
            "write_id": index,
            "device_id": device,
            "event_time": at(step * index),
            "temperature": value,
        }
        for index, value in enumerate(values)
    ]


@pytest.fixture(scope="module")
def half_hour():
    """Return stable readings with two spikes, a humidity dropout, an out-of-range distance and a five-minute outage."""
    samples = np.random.default_rng(11).normal(
        [22, 48, 150, 420], [0.2, 0.5, 1, 10], size=(360, 4)
    )
    rows = [
        row | dict(zip(SENSORS, sample, strict=True))
        for row, sample in zip(make_series(samples), samples, strict=True)
    ]
    for index, delta in zip(SPIKES, (15, -15), strict=True):
        rows[index]["temperature"] += delta
    for row in rows[70:73]:
        row["humidity"] = None
    rows[7]["distance_cm"] = 999.0
    return rows[:180] + rows[240:]


@pytest.mark.parametrize("rule", ["rolling_iqr", "hampel"])
def test_rolling_rules_flag_spikes_but_not_step_changes(spark, half_hour, rule):
    rows = half_hour + make_series([18.0] * 30 + [23.0] * 30, device="step")
    outliers = rows_to_dicts(
        clean_and_flag(
            create_dataframe(spark, READINGS, rows), NAMED_RULES[rule]
        ).where("temperature_is_outlier")
    )
    assert sorted((row["device_id"], row["write_id"]) for row in outliers) == [
        ("d", index) for index in SPIKES
    ]


def test_pipeline_removes_invalid_values_and_limits_outage_imputation(spark, half_hour):
    prepared = prepare_readings(create_dataframe(spark, READINGS, half_hour))
    (report,), windows = rows_to_dicts(prepared.report()), rows_to_dicts(
        prepared.windows()
    )
    assert (
        report["windows"],
        report["empty_windows"],
        report["rows_dropped"],
        report["rows_out"],
    ) == (60, 10, 5, 55)
    assert report["distance_cm"]["out_of_range"] == 1
    assert report["temperature"]["outliers"] == 2
    assert report["humidity"]["missing_before"] == 3
    assert len(windows) == 55
    assert all(
        None not in row.values() and abs(row["temperature"] - 22) < 1 for row in windows
    )
    assert (
        min(row["humidity_minmax"] for row in windows),
        max(row["humidity_minmax"] for row in windows),
    ) == (0, 1)


@pytest.mark.parametrize("split", [False, True])
@pytest.mark.parametrize(
    "rule",
    [OutlierRule("iqr", 4, iqr_factor=1.0), OutlierRule("zscore", 6, sigmas=2.0)],
)
def test_even_length_rolling_windows_match_pandas(spark, rule, split):
    rng = np.random.default_rng(3)
    values = pd.Series(rng.normal(20, 3, 200)).mask(rng.random(200) < 0.3)
    rolling = values.rolling(rule.window, 3, center=True)
    if rule.method == "iqr":
        expected = rolling.quantile(0.75) + np.maximum(
            rolling.quantile(0.75) - rolling.quantile(0.25), 0.5
        )
    else:
        abs_deviations = np.abs(values - rolling.median()).rolling(
            rule.window, 3, center=True
        )
        expected = rolling.median() + 2 * np.maximum(
            1.4826 * abs_deviations.median(), 0.5
        )
    with force_large_group_paths(spark) if split else nullcontext():
        actual = column(
            clean_and_flag(
                create_dataframe(spark, READINGS, make_series(values)), rule
            ),
            "temperature_hi",
            "event_time",
        )
    np.testing.assert_allclose(np.array(actual, dtype=float), expected)


@pytest.mark.parametrize("limit", [1, 2, 3, 5])
def test_fill_gaps_matches_pandas(spark, limit):
    rng = np.random.default_rng(limit)
    wide_pdf = pd.DataFrame(rng.normal(20, 3, (40, 25))).mask(
        rng.random((40, 25)) < 0.8
    )
    rows = [
        row
        for device, values in wide_pdf.items()
        for row in make_series(values, step=30, device=str(device))
    ]
    filled_df = fill_gaps(
        window_means(clean_readings(create_dataframe(spark, READINGS, rows)), "30s"),
        "30s",
        limit,
    )
    expected = (
        wide_pdf.interpolate(limit=limit, limit_area="inside")
        .ffill(limit=1)
        .bfill(limit=1)
        .stack()
        .dropna()
    )
    assert_same_rows(
        filled_df.select("device_id", "window_start", "temperature").dropna(),
        [
            {
                "device_id": str(device),
                "window_start": at(30 * index),
                "temperature": value,
            }
            for (index, device), value in expected.items()
        ],
    )


def test_resampling_generates_every_window_in_long_gap(spark):
    resampled_df = resample(
        clean_readings(
            create_dataframe(
                spark, READINGS, make_series([20.0, 21.0], step=30 * 25_000)
            )
        )
    )
    assert tuple(
        resampled_df.selectExpr(
            "count(*)", "count(DISTINCT window_start)", "sum(n_samples)"
        ).first()
    ) == (25_001, 25_001, 2)


def test_cleaning_handles_string_values_and_missing_columns(spark):
    rows = [
        ("d", at(index), index, text)
        for index, text in enumerate(["21.5", "warm", "NaN", "81"])
    ]
    cleaned_df = clean_readings(
        spark.createDataFrame(
            rows,
            "device_id string, event_time timestamp, write_id int, temperature string",
        )
    )
    assert column(cleaned_df, "temperature", "write_id") == [21.5, None, None, None]
    assert column(cleaned_df, "temperature_out_of_range", "write_id") == [
        False,
        False,
        False,
        True,
    ]
    assert column(cleaned_df, "humidity", "write_id") == [None] * 4


@pytest.mark.parametrize(
    ("build", "complaint"),
    [
        (lambda: OutlierRule("median"), "outlier method"),
        (lambda: OutlierRule("iqr", window=502), "outlier window"),
        (lambda: PreparationSettings(fill_limit=0), "fill limit"),
        (lambda: PreparationSettings(rule="7min"), "window rule"),
        (lambda: PreparationSettings(feature_rows=1), "features"),
    ],
)
def test_invalid_settings_are_rejected(build, complaint):
    with pytest.raises(ValueError, match=complaint):
        build()


def test_preprocess_writes_table_exports_and_reports(spark, half_hour, store, tmp_path):
    other_rows = make_series([20.0, 21.0], device="too-few") + make_series(
        [20.0] * 9, device="other"
    )
    source = ParquetFolder(
        spark, write_table(tmp_path, READINGS, half_hour + other_rows)
    )
    export_dir = tmp_path / "exports"
    prepared_1min = preprocess(
        source,
        store=store,
        period=Period(at(600)),
        device="d",
        settings=replace(JOB_SETTINGS, rule="1min"),
    )
    for _ in range(2):
        prepared = preprocess(source, str(export_dir), store)

    assert min(column(prepared_1min.windows(), "window_start")) == at(600)
    assert_same_rows(
        store.read(PREPARED_WINDOWS), prepared.windows().union(prepared_1min.windows())
    )
    assert_same_rows(
        CsvExport(spark, str(export_dir / "processed")).read(PREPARED_WINDOWS),
        prepared.windows(),
    )
    (raw_file,) = export_dir.glob("raw/current/device=d/*.csv")
    raw_rows = list(csv.DictReader(raw_file.read_text().splitlines()))
    assert [float(row["temperature"]) for row in raw_rows] == [
        row["temperature"] for row in half_hour
    ]
    assert raw_rows[0]["event_time"] == "2025-03-09T05:00:00.000000Z"
    reports = {
        file.parent.name: json.loads(file.read_text())
        for file in export_dir.glob("reports/current/*/*.json")
    }
    assert reports.keys() == {"device=d", "device=other"}
    temperature_stats = reports["device=d"]["temperature"]
    assert (temperature_stats["outliers"], temperature_stats["bound_lo"]) == (
        2,
        round(temperature_stats["bound_lo"], 3),
    )


def load_csv_readings(folder):
    return [
        row | {"write_id": index}
        for index, row in enumerate(
            plain_readers.read_csv(read_table(folder, CSV_FILES))
        )
    ]


def load_point_log_readings(folder):
    points = plain_readers.read_log(read_table(folder, POINT_LOG_LINES))
    readings = [
        point
        for point in points
        if point["measurement"] == READINGS.name and point["device_id"] is not None
    ]
    return [point | {"write_id": point["line_no"]} for point in readings]


def load_message_readings(folder):
    return [
        row | {"write_id": row["msg_id"]}
        for row in plain_collector.collect(
            read_table(folder, MESSAGES)
        ).readings_table()
    ]


def load_cleaned_series(folder):
    values_by_series = defaultdict(list)
    for row in rows_to_dicts(
        run_sql(load_definitions()["outliers_global_zscore"], folder)
    ):
        values_by_series[row["device_id"], row["sensor"]].append(row["sensor_value"])
    return {key: np.array(values) for key, values in values_by_series.items()}


def test_week_of_constant_values_normalizes_to_exactly_zero(spark):
    rows = [
        {"device_id": "d", "window_start": at(30 * n), "light_lux": 54321.7}
        for n in range(20_160)
    ]
    scaled_df = normalize(create_dataframe(spark, WINDOW_LEVELS, rows), ["device_id"])
    assert [
        tuple(row)
        for row in scaled_df.select("light_lux_minmax", "light_lux_z")
        .distinct()
        .collect()
    ] == [(0, 0)]


@pytest.mark.parametrize(
    ("options", "flagged"),
    [
        ({}, (1, 1)),
        ({"sensors": ["humidity"]}, (0, 1)),
        ({"spread_floors": {"humidity": 10}}, (1, 0)),
    ],
)
def test_outlier_sensors_and_spread_floors_are_configurable(spark, options, flagged):
    rows = [
        row | {"humidity": row["temperature"]}
        for row in make_series([20.0] * 9 + [30.0])
    ]
    result_df = clean_and_flag(
        create_dataframe(spark, READINGS, rows), OutlierRule(**options)
    )
    assert (
        result_df.selectExpr(
            "count_if(temperature_is_outlier)", "count_if(humidity_is_outlier)"
        ).first()
        == flagged
    )
