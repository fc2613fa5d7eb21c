"""Test streaming jobs across multiple micro-batches and restarts."""

import random
from pathlib import Path

import pytest

from fleetgauge.operators.outliers import NAMED_RULES
from fleetgauge.operators.preparation import (
    JOB_SETTINGS,
    PreparationSettings,
    prepare_readings,
)
from fleetgauge.periods import Period
from fleetgauge.schemas import (
    MESSAGES,
    PREPARED_WINDOWS,
    QUALITY_EVENTS,
    READINGS,
    REJECTIONS,
    SCALED_COLUMNS,
)
from fleetgauge.sensors import AlertThresholds
from fleetgauge.sinks.store import Table
from fleetgauge.sources.messages import stream_files
from fleetgauge.sources.replay import run_replay
from fleetgauge.sources.tables import Source
from fleetgauge.streaming.batches import (
    COMPACT_EVERY_SETTING,
    start_foreach_batch,
    start_upserting,
    stop_after_next_batch,
)
from fleetgauge.streaming.monitors import (
    ALERT_STATES,
    start_quality_windows,
    start_threshold_alerts,
)
from fleetgauge.streaming.preprocess import start_incremental_preprocess
from fleetgauge.streaming.refresh import start_refresh_loop
from fleetgauge.streaming.window_means import WINDOW_MEANS, start_window_means
from tests.support import (
    START_MS,
    assert_same_rows,
    at,
    column,
    create_dataframe,
    session_settings,
)


class ManualStreamSource:
    """A file-based streaming source that emits only the batches a test sends."""

    def __init__(self, spark, folder, spec):
        self.spark = spark
        self.path = str(folder / "inbox")
        self.spec = spec
        self.sent = []
        (folder / "inbox").mkdir()
        self.stream = spark.readStream.schema(spec.ddl).parquet(self.path)

    def send(self, rows):
        rows_with_ids = [
            row | {self.spec.columns[0]: row_id}
            for row_id, row in enumerate(rows, start=len(self.sent))
        ]
        create_dataframe(self.spark, self.spec, rows_with_ids).coalesce(
            1
        ).write.parquet(self.path, mode="append")
        self.sent += rows_with_ids


def make_reading(second, device="d", **values):
    return {
        "device_id": device,
        "group_name": "g",
        "ts_source": "device",
        "event_time": at(second),
    } | values


def test_micro_batches_share_partitions_and_are_compacted(
    spark, store, progress, tmp_path
):
    source = ManualStreamSource(spark, tmp_path, READINGS)
    table = store.table(READINGS)
    for second in range(9):
        source.send([make_reading(second)])
    with session_settings(spark, {COMPACT_EVERY_SETTING: 4}):
        run_replay(
            start_upserting(
                stream_files(spark, source.path, READINGS, files_per_batch=1),
                table,
                progress,
            )
        )
    files = list(Path(table.path).rglob("*.parquet"))
    assert len(files) == 2 and len({file.parent for file in files}) == 1
    assert column(table.read(), "write_id") == list(range(9))


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (start_window_means, WINDOW_MEANS),
        (start_incremental_preprocess, PREPARED_WINDOWS),
    ],
)
def test_micro_batch_prunes_earlier_date_partitions(
    spark, store, progress, tmp_path, start, table
):
    source = ManualStreamSource(spark, tmp_path, READINGS)
    today = 5 * 86400
    source.send(
        [
            make_reading(day + second, temperature=20.0)
            for day in (0, today)
            for second in range(0, 1200, 30)
        ]
    )
    run_replay(start(source.stream, store, progress))
    # Corrupt the first day's files so that the test fails if any of them is read.
    for file in Path(store.root).glob("*/*=2025-03-09/*/*.parquet"):
        file.write_bytes(b"not Parquet")
    source.send([make_reading(today + 1171, temperature=20.5)])
    run_replay(start(source.stream, store, progress))
    assert column(store.read(table, Period(at(today + 1140))), "temperature") == [
        20.0,
        20.25,
    ]


def test_alert_thresholds_are_configurable(spark, store, progress, tmp_path):
    source = ManualStreamSource(spark, tmp_path, READINGS)
    source.send([make_reading(0, temperature=25.0, humidity=25.0)])
    run_replay(
        start_threshold_alerts(
            source.stream,
            store,
            progress,
            AlertThresholds(max_temperature=24, min_humidity=25),
        )
    )
    assert column(store.read(ALERT_STATES), "in_alert", "sensor") == [False, True]
    assert "RocksDB" in Path(progress, "offsets", "0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    "settings", [JOB_SETTINGS, PreparationSettings(outliers=NAMED_RULES["hampel"])]
)
def test_late_readings_update_earlier_windows(
    spark, store, progress, tmp_path, settings
):
    rng = random.Random(5)
    source = ManualStreamSource(spark, tmp_path, READINGS)

    def make_noisy_readings(seconds, devices):
        return [
            make_reading(second, f"d{device}", temperature=20 + rng.gauss(0, 1) ** 3)
            for device in devices
            for second in seconds
        ]

    batches = [
        make_noisy_readings(range(0, 3000, 30), range(30))
        + [make_reading(0, "slow", humidity=40.0)],
        make_noisy_readings(range(2401, 2410), range(15))
        + make_noisy_readings(range(3600, 3700, 30), range(10, 30))
        + [make_reading(0, "slow")],
        [
            make_reading(2900, "d0", humidity=50.0),
            make_reading(5, "slow", humidity=42.0),
            *make_noisy_readings([-60], [1]),
        ],
    ]
    for batch in batches:
        source.send(batch)
        run_replay(
            start_incremental_preprocess(source.stream, store, progress, settings)
        )
    expected_df = prepare_readings(
        create_dataframe(spark, READINGS, source.sent), settings
    ).windows()
    assert_same_rows(
        store.read(PREPARED_WINDOWS).drop(*SCALED_COLUMNS),
        expected_df.drop(*SCALED_COLUMNS),
    )
    assert store.read(PREPARED_WINDOWS, device="d0").count() == 3


def test_refresh_loop_advances_with_clock_across_restart(spark, store, progress):
    for now in (4000, 4030):
        store.table(READINGS).upsert(
            create_dataframe(
                spark,
                READINGS,
                [
                    make_reading(second, write_id=second, temperature=20.0)
                    for second in range(0, now, 10)
                ],
            )
        )
        stop_after_next_batch(
            start_refresh_loop(store, store, progress, clock=lambda now=now: at(now))
        )
    assert column(store.read(PREPARED_WINDOWS), "window_start") == [
        at(second) for second in range(390, 4030, 30)
    ]
    assert set(
        column(store.read(PREPARED_WINDOWS), "n_samples", "window_start")[:-1]
    ) == {3}


def test_refresh_loop_tolerates_concurrent_upsert(spark, store, progress, caplog):
    readings_df = create_dataframe(
        spark,
        READINGS,
        [
            make_reading(second, write_id=second, temperature=20.0)
            for second in range(5)
        ],
    )
    store.table(READINGS).upsert(readings_df)

    class StaleListingSource(Source):
        def _rows(self, spec, period):
            stale_df = store.read(spec, period)
            store.table(spec).upsert(readings_df)
            return stale_df

    stop_after_next_batch(
        start_refresh_loop(
            StaleListingSource(spark), store, progress, clock=lambda: at(60)
        )
    )
    assert "left to the next one" in caplog.text


def test_micro_batch_writes_skewed_partition_with_multiple_tasks(
    spark, store, progress, tmp_path
):
    source = ManualStreamSource(spark, tmp_path, READINGS)
    table = store.table(READINGS)
    expr_by_type = {
        "bigint": "id",
        "string": "'d'",
        "double": "rand()",
        "timestamp": f"timestamp_millis({START_MS} + id)",
    }
    select_exprs = (
        f"{expr_by_type[data_type]} AS {name}"
        for name, data_type in READINGS.types.items()
    )
    skewed_df = spark.range(0, 300_000, 1, 6).selectExpr(*select_exprs)
    source.send([make_reading(0)])
    run_replay(
        start_foreach_batch(
            source.stream, progress, lambda _, load: table.append(skewed_df, load)
        )
    )
    files = list(Path(table.path).rglob("*.parquet"))
    assert len(files) > 1 and len({file.parent for file in files}) == 1
    assert table.read().count() == 300_000
    assert (
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) is None
    )
