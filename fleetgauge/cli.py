"""Command-line interface with one subcommand per job."""

import logging
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

import fleetgauge
from fleetgauge import folders
from fleetgauge.operators import collection
from fleetgauge.operators.outliers import METHODS, OutlierRule
from fleetgauge.operators.preparation import (
    JOB_SETTINGS,
    Preparation,
    PreparationSettings,
)
from fleetgauge.operators.series import drop_empty_columns
from fleetgauge.operators.tracking import DEFAULT_COLLECTION, CollectorSettings
from fleetgauge.periods import Period, parse_lookback, parse_time
from fleetgauge.plans import maintenance, reports
from fleetgauge.plans.collector import CollectorOutput, backfill
from fleetgauge.plans.dashboard import PANELS, Dashboard
from fleetgauge.plans.preprocess import collect_and_prepare, preprocess
from fleetgauge.queries.catalog import all_queries
from fleetgauge.runtime import build_session
from fleetgauge.schemas import MESSAGES, QUALITY_EVENTS, READINGS, REJECTIONS
from fleetgauge.sensors import DEFAULT_THRESHOLDS, SENSORS, AlertThresholds
from fleetgauge.sinks.exports import CsvExport, write_csv
from fleetgauge.sinks.store import Store
from fleetgauge.sources.csv_files import CsvFiles
from fleetgauge.sources.messages import read_messages, stream_files, stream_kafka
from fleetgauge.sources.point_log import PointLog
from fleetgauge.sources.tables import ParquetFolder, Source
from fleetgauge.sources.text_lines import read_lines
from fleetgauge.streaming import collector, monitors
from fleetgauge.streaming.preprocess import start_incremental_preprocess
from fleetgauge.streaming.refresh import start_refresh_loop
from fleetgauge.streaming.silences import start_silence_watch
from fleetgauge.streaming.window_means import start_window_means

_SOURCES = {
    "store": Store,
    "parquet": ParquetFolder,
    "point-log": PointLog.from_folder,
    "csv": CsvFiles.from_folder,
    "processed-csv": CsvExport,
}

# Monitor name -> (function that starts the streaming query, input table specs).
_MONITORS = {
    "processed": (start_incremental_preprocess, [READINGS]),
    "means": (start_window_means, [READINGS]),
    "alerts": (monitors.start_threshold_alerts, [READINGS]),
    "quality": (monitors.start_quality_windows, [QUALITY_EVENTS, REJECTIONS]),
    "silences": (start_silence_watch, [MESSAGES]),
    "sequence": (collector.start_sequence_verdicts, [MESSAGES]),
    "latency": (collector.start_write_latencies, [MESSAGES]),
    "counters": (collector.start_counters, [MESSAGES]),
}

Job = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(fleetgauge.__name__).setLevel(logging.INFO)
    result_df = args.job(spark or build_session(), args)
    if result_df is not None and args.csv:
        write_csv(result_df, args.csv)
    elif result_df is not None:
        result_df.show(args.show, truncate=False)


def _collect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a captured backlog of messages."""
    output = CollectorOutput(spark, args.output, args.dry_run)
    counters_df = collection.counters(
        backfill(
            read_messages(spark, args.messages), output, _build_collector_settings(args)
        )
    )
    collection.warn_if_saturated(counters_df.first().asDict())
    return counters_df


def _collect_live(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a stream of messages and report the counters when it stops."""
    if args.kafka:
        messages_df = stream_kafka(spark, args.kafka, args.messages)
    else:
        messages_df = stream_files(spark, args.messages, MESSAGES, args.files_per_batch)
    output = CollectorOutput(spark, args.output, args.dry_run)
    options = {
        "measure": args.measure,
        "every_seconds": args.every,
        "settings": _build_collector_settings(args),
    }
    start_query = collector.start_collector
    if args.backlog:
        start_query = partial(collector.hand_over, read_messages(spark, args.backlog))
    _await_stream(
        start_query(messages_df, output, args.progress, **options), args.drain
    )
    return collector.RunningTotals(output.store).read()


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Continuously update a store table from incoming Parquet files."""
    start_query, specs = _MONITORS[args.monitor]
    if len(args.inputs) != len(specs):
        raise SystemExit(
            f"give one input folder for each of: {', '.join(spec.name for spec in specs)}"
        )
    streams = (
        stream_files(spark, *path_and_spec, args.files_per_batch)
        for path_and_spec in zip(args.inputs, specs, strict=True)
    )
    settings = {
        "processed": [_build_preparation_settings(args)],
        "means": [args.rule],
        "alerts": [_build_alert_thresholds(args)],
    }
    settings |= dict.fromkeys(
        ("sequence", "latency", "counters"), [_build_collector_settings(args)]
    )
    _await_stream(
        start_query(
            *streams,
            Store(spark, args.store),
            args.progress,
            *settings.get(args.monitor, []),
        ),
        args.drain,
    )


def _preprocess(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean, despike, resample, fill, enrich and scale readings."""
    store = Store(spark, args.store) if args.store else None
    options = {
        "period": _parse_period(args),
        "device": args.device,
        "settings": _build_preparation_settings(args),
    }
    return _summarise_preparation(
        preprocess(_open_source(spark, args), args.exports, store, **options)
    )


def _preprocess_loop(spark: SparkSession, args: Namespace) -> None:
    """Periodically reprocess the store's latest readings until stopped."""
    store = Store(spark, args.store)
    schedule = {"every_seconds": args.every, "lookback": parse_lookback(args.lookback)}
    _await_stream(
        start_refresh_loop(
            store,
            store,
            args.progress,
            exports=args.exports,
            settings=_build_preparation_settings(args),
            **schedule,
        )
    )


def _run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a captured backlog, then preprocess the stored readings."""
    messages_df = read_messages(spark, args.messages)
    return _summarise_preparation(
        collect_and_prepare(
            messages_df,
            Store(spark, args.store),
            args.exports,
            _build_preparation_settings(args),
        )
    )


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute one panel of the dashboard."""
    chart_options = {
        "rule": args.rule,
        "outlier_method": args.outlier,
        "sensor": args.sensor,
    }
    dashboard = Dashboard(
        _open_source(spark, args),
        _parse_period(args),
        args.device,
        args.as_of,
        _build_alert_thresholds(args),
        **chart_options,
    )
    panel_df = PANELS[args.panel](dashboard)
    return drop_empty_columns(panel_df) if args.hide_empty else panel_df


def _points(spark: SparkSession, args: Namespace) -> DataFrame:
    """List one measurement from a point log in time order, omitting empty columns."""
    return PointLog.from_folder(
        spark, _require_existing_folder(spark, args.log)
    ).select(args.measurement, _parse_period(args), args.device)


def _latency_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Summarise latency per component, and write the report files into a new folder."""
    return reports.latency_report(
        _open_source(spark, args), args.output, _parse_period(args), args.device
    )


def _quality_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count events by kind, stored readings and lost packets."""
    return reports.quality_report(
        _open_source(spark, args), _parse_period(args), args.device
    )


def _import(spark: SparkSession, args: Namespace) -> None:
    """Copy a folder of Parquet tables into a store."""
    maintenance.import_tables(
        ParquetFolder(spark, args.tables), Store(spark, args.store)
    )


def _replay_buffer(spark: SparkSession, args: Namespace) -> None:
    """Write the points that a gateway buffered during an outage to the store."""
    store = Store(spark, args.store)
    maintenance.restore_buffered_points(
        maintenance.replay_buffer(read_lines(spark, args.buffer), store), store
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in a store's tables without changing the data."""
    num_compacted = maintenance.compact(
        Store(spark, _require_existing_folder(spark, args.store)), args.day
    )
    logging.getLogger(__name__).info("%d partitions compacted", num_compacted)


def _expire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete rows older than their retention period."""
    retention = maintenance.Retention(args.raw_days, args.processed_days)
    return maintenance.apply_retention(
        Store(spark, _require_existing_folder(spark, args.store)), args.as_of, retention
    )


def _delete(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete a time range, or everything, from all tables of a store."""
    return maintenance.delete_range(
        Store(spark, _require_existing_folder(spark, args.store)),
        Period(*args.range or ()),
    )


def _queries(spark: SparkSession, _: Namespace) -> DataFrame:
    """List the named queries."""
    descriptions = [(name, query.__doc__) for name, query in all_queries().items()]
    return spark.createDataFrame(descriptions, "name string, returns string")


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over a folder of recorded tables."""
    return all_queries()[args.name](spark, args.tables)


def _open_source(spark: SparkSession, args: Namespace) -> Source:
    folder = _require_existing_folder(spark, args.source)
    if args.format == "csv":
        return CsvFiles.from_folder(spark, folder, args.device)
    return _SOURCES[args.format](spark, folder)


def _require_existing_folder(spark: SparkSession, folder: str) -> str:
    """Return ``folder``, or exit if it is missing. A missing store reads as empty, which would hide a mistyped path."""
    if not folders.exists(spark, folder):
        raise SystemExit(f"no such folder: {folder}")
    return folder


def _parse_period(args: Namespace) -> Period:
    return Period.parse(args.start, args.stop, args.as_of)


def _build_preparation_settings(args: Namespace) -> PreparationSettings:
    spread_floors = {sensor: float(floor) for sensor, floor in args.spread_floor}
    outlier_rule = OutlierRule(
        args.outlier,
        args.outlier_window,
        sensors=args.outlier_sensors,
        spread_floors=spread_floors,
    )
    return PreparationSettings(args.rule, outlier_rule, args.fill_limit)


def _build_collector_settings(args: Namespace) -> CollectorSettings:
    return CollectorSettings(args.group, args.remembered_seqs)


def _build_alert_thresholds(args: Namespace) -> AlertThresholds:
    return AlertThresholds(
        args.max_temperature, args.min_humidity, args.min_distance_cm
    )


def _summarise_preparation(result: Preparation) -> DataFrame:
    return result.report().drop(*SENSORS)


def _await_stream(query: StreamingQuery, drain: bool = False) -> None:
    """Block until the query is interrupted or terminates or, with ``drain``, has processed all available data."""
    try:
        if drain:
            query.processAllAvailable()
            return
        stop_event = threading.Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        while not stop_event.is_set() and not query.awaitTermination(1):
            continue
    finally:
        query.stop()


def _source_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--format",
        choices=_SOURCES,
        default="store",
        help="what the source folder holds",
    )
    _selection_options(command)


def _selection_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--start",
        help="a look-back such as 30m, 1h or 2d, or an RFC 3339 time; default: all",
    )
    command.add_argument("--stop", help="an RFC 3339 time, included")
    command.add_argument("--device", help="only this device")
    _clock_option(command)


def _clock_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--as-of",
        type=parse_time,
        default=datetime.now(UTC),
        help="the time to take as now",
    )


def _setting_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--rule", default=JOB_SETTINGS.rule, help="window length, such as 10s or 5min"
    )
    command.add_argument(
        "--outlier", choices=METHODS, default=JOB_SETTINGS.outliers.method
    )


def _preparation_options(command: ArgumentParser) -> None:
    _setting_options(command)
    command.add_argument(
        "--outlier-sensors",
        nargs="*",
        choices=SENSORS,
        default=SENSORS,
        help="default: all",
    )
    command.add_argument(
        "--spread-floor",
        nargs=2,
        action="append",
        default=[],
        metavar=("SENSOR", "SPREAD"),
    )
    command.add_argument(
        "--outlier-window",
        type=int,
        default=JOB_SETTINGS.outliers.window,
        help="readings; 0 for the whole history",
    )
    command.add_argument(
        "--fill-limit",
        type=int,
        default=JOB_SETTINGS.fill_limit,
        help="windows to interpolate",
    )


def _exports_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--exports", help="write CSV files and reports per device under this folder"
    )


def _alert_options(command: ArgumentParser) -> None:
    for name, default in vars(DEFAULT_THRESHOLDS).items():
        command.add_argument(
            f"--{name.replace('_', '-')}",
            type=float,
            default=default,
            help="alert threshold",
        )


def _stream_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--files-per-batch",
        type=int,
        default=1000,
        help="bounds the size of a micro-batch",
    )
    command.add_argument(
        "--drain",
        action="store_true",
        help="stop once everything available is processed",
    )


def _collection_options(command: ArgumentParser) -> None:
    command.add_argument("--group", help="collect only this group's topics")
    command.add_argument(
        "--remembered-seqs",
        type=int,
        default=DEFAULT_COLLECTION.remembered_seqs,
        help="per device, to see duplicates",
    )


def _dry_run_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--dry-run",
        action="store_true",
        help="write a JSON Lines point log instead of tables",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fleetgauge", description=fleetgauge.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        job: Job,
        positionals: str,
        *option_adders: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for arg_name in positionals.split():
            command.add_argument(arg_name)
        for add_options in option_adders:
            add_options(command)
        command.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="how much of the result to print",
        )
        command.add_argument(
            "--csv",
            metavar="FOLDER",
            help="write the whole result to this new folder instead",
        )
        return command

    add_command(
        "collect", _collect, "messages output", _collection_options, _dry_run_option
    )

    live_options = _collection_options, _stream_options
    live_parser = add_command(
        "collect-live",
        _collect_live,
        "messages output progress",
        _dry_run_option,
        *live_options,
    )
    live_parser.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="read from Kafka; MESSAGES then names the topic",
    )
    live_parser.add_argument(
        "--every",
        type=int,
        default=0,
        metavar="SECONDS",
        help="least time between two batches",
    )
    live_parser.add_argument(
        "--backlog",
        metavar="CAPTURE",
        help="backfill this capture first, and go on from its end",
    )
    live_parser.add_argument(
        "--measure",
        action="store_true",
        help="time the collector's own checking and writing",
    )

    watch_parser = add_command(
        "watch",
        _watch,
        "store progress",
        *live_options,
        _preparation_options,
        _alert_options,
    )
    watch_parser.add_argument("monitor", choices=_MONITORS)
    watch_parser.add_argument("inputs", nargs="+")

    preprocess_parser = add_command(
        "preprocess",
        _preprocess,
        "source",
        _source_options,
        _preparation_options,
        _exports_option,
    )
    preprocess_parser.add_argument("--store", help="upsert the windows into this store")

    loop_parser = add_command(
        "preprocess-loop",
        _preprocess_loop,
        "store progress",
        _preparation_options,
        _exports_option,
    )
    loop_parser.add_argument("--lookback", default="1h")
    loop_parser.add_argument("--every", type=int, default=60, metavar="SECONDS")

    add_command("run-all", _run_all, "messages store exports", _preparation_options)

    dashboard_parser = add_command(
        "dashboard",
        _dashboard,
        "source",
        _source_options,
        _alert_options,
        _setting_options,
    )
    dashboard_parser.add_argument(
        "--sensor", choices=SENSORS, help="chart only this sensor"
    )
    dashboard_parser.add_argument("panel", choices=PANELS)
    dashboard_parser.add_argument(
        "--hide-empty", action="store_true", help="leave out columns without any value"
    )

    add_command("points", _points, "log measurement", _selection_options)
    add_command("latency-report", _latency_report, "source output", _source_options)
    add_command("quality-report", _quality_report, "source", _source_options)
    add_command("import", _import, "tables store")
    add_command("replay-buffer", _replay_buffer, "buffer store")
    add_command("compact", _compact, "store").add_argument(
        "--day", type=date.fromisoformat, help="a UTC date; default: all"
    )

    expire_parser = add_command("expire", _expire, "store", _clock_option)
    expire_parser.add_argument(
        "--raw-days", type=int, default=maintenance.DEFAULT_RETENTION.raw_days
    )
    expire_parser.add_argument(
        "--processed-days",
        type=int,
        default=maintenance.DEFAULT_RETENTION.processed_days,
    )

    delete_scope = add_command("delete", _delete, "store").add_mutually_exclusive_group(
        required=True
    )
    delete_scope.add_argument(
        "--range",
        nargs=2,
        type=parse_time,
        metavar=("START", "STOP"),
        help="STOP is excluded",
    )
    delete_scope.add_argument("--everything", action="store_true")

    add_command("queries", _queries, "").set_defaults(show=len(all_queries()))
    add_command("query", _query, "tables").add_argument(
        "name", choices=all_queries(), metavar="name"
    )
    return parser
