"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from fleetgauge.operators.history import find_alert_episodes
from fleetgauge.operators.large_groups import find_large_groups
from fleetgauge.operators.preparation import (
    JOB_SETTINGS,
    WHOLE_HISTORY_SETTINGS,
    prepare_readings,
)
from fleetgauge.operators.resampling import resample
from fleetgauge.operators.tracking import track_messages
from fleetgauge.periods import Period
from fleetgauge.plans import reports
from fleetgauge.queries import messages, monitoring, series, stages
from fleetgauge.queries import store as store_queries
from fleetgauge.queries.recording import Recording
from fleetgauge.schemas import LATENCY_METRICS, MESSAGES, READINGS
from tests.support import (
    at,
    column,
    create_dataframe,
    rows_to_dicts,
    session_settings,
    force_large_group_paths,
)

JVM_HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_physical_plan


def count_nodes(plan, node_pattern):
    return len(re.findall(rf"(?m)^\(\d+\) {node_pattern}\b", plan))


@pytest.mark.parametrize("settings", [JOB_SETTINGS, WHOLE_HISTORY_SETTINGS])
def test_preparation_without_skew_uses_one_scan_and_one_shuffle(
    spark, small_dir, explain, settings
):
    plan = explain(
        prepare_readings(Recording(spark, small_dir).read(READINGS), settings).windows()
    )
    assert (count_nodes(plan, "Scan"), count_nodes(plan, "Exchange")) == (1, 1)
    assert "rssi" not in plan


def test_validation_parses_once_and_sends_only_parse_failures_to_udf(
    spark, small_dir, explain
):
    plan = explain(messages.validate_fields(spark, small_dir))
    assert plan.count("from_json(") == 1
    assert sorted(
        re.findall(r"parseJson\(concat\(\[, (_text|pythonUDF|_rewritten)", plan)
    )[:1] == ["_text"]
    assert (
        plan.count("parseJson(") == 2
        and count_nodes(plan, r"\w*(?:Python|Arrow|Pandas)") == 1
    )
    assert re.search(
        r"rewrite_all\(if \(isnull\(_parsed#\d+\)\) _text#\d+ else null\)", plan
    )


def test_latency_report_scans_table_at_most_three_times(spark, small_dir, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    class RowCountingRecording(Recording):
        def _rows(self, spec, period):
            return super()._rows(spec, period).mapInArrow(count_rows, spec.ddl)

    with force_large_group_paths(spark):
        reports.latency_report(
            RowCountingRecording(spark, small_dir), str(tmp_path)
        ).collect()
    assert (
        0
        < rows_read.value
        <= 3 * Recording(spark, small_dir).read(LATENCY_METRICS).count()
    )


def test_resampling_distributes_long_gap_across_partitions(spark):
    readings = create_dataframe(
        spark,
        READINGS,
        [{"device_id": "d", "event_time": at(second)} for second in (0, 30 * 399_999)],
    )
    rows_per_task = column(
        resample(readings)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count(),
        "count",
    )
    assert sum(rows_per_task) == 400_000 and max(rows_per_task) < 200_000


@pytest.mark.parametrize(
    "query",
    [
        messages.validate_fields,
        store_queries.read_point_log,
        stages.outliers_rolling_iqr,
        stages.impute_windows,
    ],
)
def test_generated_methods_fit_jit_size_limit(spark, small_dir, explain, query):
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain(query(spark, small_dir), "codegen")
        )
    assert max(map(int, method_sizes)) <= JVM_HUGE_METHOD_LIMIT


def test_device_and_time_filters_are_pushed_down(spark, small_dir, explain):
    pushed_filters = re.search(
        "PushedFilters: .*", explain(series.device_hour_lookup(spark, small_dir))
    )[0]
    assert "EqualTo(device_id,rig-01)" in pushed_filters
    assert "GreaterThanOrEqual(event_time" in pushed_filters


def test_store_read_prunes_date_partitions(spark, store):
    store.table(READINGS).append(
        create_dataframe(
            spark, READINGS, [{"event_time": at(day * 86400)} for day in range(4)]
        )
    )
    (file,) = store.read(READINGS, Period(at(19 * 3600), at(43 * 3600))).inputFiles()
    assert "2025-03-10" in file


def test_latest_readings_applies_limit_before_shuffle(spark, small_dir, explain):
    assert "20, Partial" in explain(monitoring.latest_readings(spark, small_dir))


def test_find_large_groups_detects_skewed_key(spark):
    df = spark.range(450_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key")
    assert rows_to_dicts(find_large_groups(df, ["key"]).keys) == [{"key": -1}]
    assert find_large_groups(df.where("key >= 0"), ["key"]) is None


def test_burst_with_identical_timestamps_is_split_evenly(spark):
    burst = [
        {"msg_id": seq, "recv_ms": 0, "topic": "site/telemetry"}
        | {"payload": f'{{"device_id":"d","seq":{seq},"humidity":1}}'.encode()}
        for seq in range(3000)
    ]
    with force_large_group_paths(spark, group_rows=300):
        tracked_df = track_messages(create_dataframe(spark, MESSAGES, burst))
    assert max(column(tracked_df.groupBy("piece").count(), "count")) < 600
    assert column(tracked_df.groupBy("status").count(), "count", "status") == [1, 2999]


def test_normal_values_do_not_inflate_alert_aggregations(spark):
    def get_aggregate_row_counts(node):
        node_counts = (
            [node.metrics().apply("numOutputRows").value()]
            if "Aggregate" in node.nodeName()
            else []
        )
        return node_counts + [
            count
            for n in range(node.children().size())
            for count in get_aggregate_row_counts(node.children().apply(n))
        ]

    anomalies = {500: 40.0, 501: None, 502: 41.0, 503: None}
    rows = [
        {"device_id": "d", "event_time": at(n), "temperature": anomalies.get(n, 20.0)}
        for n in range(1000)
    ]
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        episodes = find_alert_episodes(create_dataframe(spark, READINGS, rows))
        (episode,) = rows_to_dicts(episodes)
    assert (episode["start_time"], episode["n_values"], episode["cleared_time"]) == (
        at(500),
        2,
        at(504),
    )
    assert (
        0
        < max(get_aggregate_row_counts(episodes._jdf.queryExecution().executedPlan()))
        < 10
    )
