"""Test fleet-wide exports, which write many small files in the same format as Spark's built-in writers."""

from functools import partial
from pathlib import Path

import pytest

from fleetgauge.schemas import READINGS
from fleetgauge.sinks.exports import (
    CURRENT,
    write_csv_per_device,
    write_json_per_device,
)
from tests.support import at, create_dataframe


def list_exported_files(path):
    return list(Path(path, CURRENT).glob("*/part-*"))


def test_fleet_reports_are_written_by_multiple_tasks(spark, tmp_path):
    write_json_per_device(
        spark.range(40).selectExpr("concat('d', id) AS device_id"), str(tmp_path)
    )
    files = list_exported_files(tmp_path)
    assert (
        len(files) == 40 and len({file.name[: len("part-00000")] for file in files}) > 1
    )


@pytest.mark.parametrize(
    "write", [write_json_per_device, partial(write_csv_per_device, time="event_time")]
)
def test_fleet_and_single_device_exports_are_identical(spark, tmp_path, write):
    devices = [
        "plain",
        "UPPER",
        "",
        None,
        " spaced ",
        'a,"b"',
        "two\nlines",
        "#ü/..",
        "back\\slash",
    ]
    values = [None, float("nan"), float("inf"), 1e-7, 20.5]
    rows = [
        {"device_id": device, "event_time": at(index + 0.25), "temperature": value}
        for device in devices
        for index, value in enumerate(values)
    ]

    def export_and_read(whole_fleet):
        path = str(tmp_path / f"fleet 100% {whole_fleet}")
        write(create_dataframe(spark, READINGS, rows), path, whole_fleet=whole_fleet)
        return {
            (file.parent.name, file.suffix): file.read_bytes()
            for file in list_exported_files(path)
        }

    fleet_export = export_and_read(True)
    assert len(fleet_export) == len(devices) and fleet_export == export_and_read(False)
