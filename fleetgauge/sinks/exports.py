"""CSV and JSON exports for users and downstream tools. Timestamps are UTC; nulls are empty cells or omitted keys.

Per-device exports are written to ``<path>/current/device=<name>``. A full-fleet export is written to a staging
directory and published with a rename, so readers never see partial output and the cost of publishing is independent
of fleet size. The previous export is archived under ``<path>/_earlier``, which Spark's readers ignore.
"""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from fleetgauge import folders
from fleetgauge.periods import ALL_TIME, Period
from fleetgauge.runtime import empty_dataframe, shuffle_partitions
from fleetgauge.schemas import ARRIVAL_ORDER, DEAD_LETTERS, WINDOW_LEVELS, TableSpec
from fleetgauge.sinks.mounted_files import write_per_device
from fleetgauge.sources.tables import Source

CURRENT = "current"

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_OPTIONS = _TIMESTAMP_OPTIONS | {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Tasks commit their files directly to the output path, which is safe because the staging directory has no readers.
_COMMITTER_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": 2}
# Simple IDs are used as directory names. Others are truncated, sanitized and given a hash suffix to fit
# name length limits and avoid collisions on case-insensitive file systems.
_DEVICE_FOLDER = r"""if(device_id RLIKE r'\A[a-z0-9_-]{1,32}\z', device_id,
    concat(regexp_replace(left(device_id, 32), '[^A-Za-z0-9_-]', '_'), '.', left(sha2(device_id, 256), 24)))"""


def write_csv_per_device(
    rows: DataFrame, path: str, time: str, whole_fleet: bool = True
) -> None:
    """Export each device's rows as CSV in time order. If ``whole_fleet`` is false, other devices' files are kept.

    If present, ``write_id`` breaks timestamp ties so that the earliest write comes first. It is not exported.
    """
    sort_columns = [name for name in (time, "write_id") if name in rows.columns]
    _publish(
        _rebalance_by_device(rows, *sort_columns).drop("write_id"),
        path,
        whole_fleet,
        "csv",
        _CSV_OPTIONS,
    )


def write_json_per_device(rows: DataFrame, path: str, whole_fleet: bool = True) -> None:
    """Export a few rows per device as JSON. If ``whole_fleet`` is false, other devices' files are kept."""
    # File count dominates the cost. Size-based partitioning would put the whole fleet's reports in one task.
    partitioned_df = (
        _with_device_partition(rows)
        .repartition(shuffle_partitions(rows.sparkSession), "device")
        .sortWithinPartitions("device")
    )
    _publish(
        partitioned_df,
        path,
        whole_fleet,
        "json",
        _TIMESTAMP_OPTIONS | {"ignoreNullFields": False},
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV to a new directory. Sort order is preserved across files when they are read in file name order."""
    rows.write.options(**_CSV_OPTIONS).csv(path)


def write_dead_letters(
    letters: DataFrame, path: str, load: str, may_overlap: bool = False
) -> None:
    """Write rejected messages to a JSON Lines directory, replacing any earlier output for the same ``load``.

    If ``may_overlap`` is set, messages already written by other loads are skipped.
    """
    if may_overlap and folders.glob_paths(letters.sparkSession, path, "load_id=*"):
        existing_df = letters.sparkSession.read.schema(
            f"{DEAD_LETTERS.ddl}, load_id string"
        ).json(path)
        other_loads_df = existing_df.filter(F.col("load_id") != load)
        letters = letters.join(other_loads_df, list(ARRIVAL_ORDER), "left_anti").select(
            DEAD_LETTERS.columns
        )
    idempotent_writer(letters, load).json(path)


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DEAD_LETTERS.ddl).json(path, recursiveFileLookup=True)


def idempotent_writer(rows: DataFrame, load: str) -> DataFrameWriter:
    """Return a writer that overwrites only this load's partition, so retries cannot create duplicates."""
    return _with_dynamic_overwrite(
        rows.selectExpr("*", f"'{load}' AS load_id").write.partitionBy("load_id")
    )


class CsvExport(Source):
    """Source for processed windows exported by ``write_csv_per_device``. All other tables read as empty."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark)
        self.path = path

    def read(
        self, spec: TableSpec, period: Period = ALL_TIME, device: str | None = None
    ) -> DataFrame:
        """Read the rows within ``period``. If ``device`` is given, only its partition is scanned."""
        if device is None:
            return self._rows(spec, period)
        partition_value = self.spark.sql(
            f"SELECT {_DEVICE_FOLDER} FROM VALUES (?) AS given(device_id)", [device]
        ).first()[0]
        folder = f"{self.path}/{CURRENT}/device={partition_value}"
        if not folders.exists(self.spark, folder):
            return empty_dataframe(self.spark, spec.types)
        return self._load(folder, spec, period)

    def _rows(self, spec: TableSpec, period: Period) -> DataFrame:
        return self._load(f"{self.path}/{CURRENT}", spec, period)

    def _load(self, folder: str, spec: TableSpec, period: Period) -> DataFrame:
        """Read CSV in multiline mode, since IDs may contain line breaks.

        This makes files non-splittable, but each file is no larger than the output of one write task.
        """
        if spec.name != WINDOW_LEVELS.name:
            return empty_dataframe(self.spark, spec.types)
        reader = self.spark.read.schema(spec.ddl).options(
            multiLine=True, recursiveFileLookup=True, **_CSV_OPTIONS
        )
        # CSV does not distinguish empty strings from nulls, and key columns are never null.
        return (
            reader.csv(folder)
            .fillna("", list(spec.key))
            .filter(period.covers(spec.time))
        )


def _rebalance_by_device(rows: DataFrame, *sort_columns: str) -> DataFrame:
    """Rebalance and sort by device. Most devices get one file; skewed ones are split across tasks and files."""
    return (
        _with_device_partition(rows)
        .hint("rebalance", "device")
        .sortWithinPartitions("device", *sort_columns)
    )


def _with_device_partition(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", f"{_DEVICE_FOLDER} AS device")


def _publish(
    rows: DataFrame, path: str, whole_fleet: bool, file_format: str, options: dict
) -> None:
    spark = rows.sparkSession
    current_path = f"{path}/{CURRENT}"
    run_id = uuid.uuid4().hex
    writer = (
        rows.write.format(file_format)
        .partitionBy("device")
        .options(**options, **folders.NO_LOCAL_CHECKSUMS)
    )
    if not whole_fleet:
        _with_dynamic_overwrite(writer).save(current_path)
        return
    scheme, _, staging_path = folders.qualify_path(
        spark, f"{path}/_new/{run_id}"
    ).partition(":")
    if scheme == "file":
        _write_mounted(rows, staging_path, file_format, options)
    else:
        writer.options(**_COMMITTER_OPTIONS).save(f"{path}/_new/{run_id}")
    if folders.exists(spark, current_path):
        folders.move(spark, current_path, f"{path}/_earlier/{run_id}")
    folders.move(spark, f"{path}/_new/{run_id}", current_path)


def _write_mounted(
    rows: DataFrame, folder: str, file_format: str, options: dict
) -> None:
    columns = rows.drop("device").columns
    options_sql = ", ".join(
        f"{key!r}, {str(value)!r}" for key, value in options.items()
    )
    line_expr = f"to_{file_format}(struct({', '.join(f'`{name}`' for name in columns)}), map({options_sql}))"
    write_per_device(
        rows,
        line_expr,
        folder,
        file_format,
        ",".join(columns) + "\n" if options.get("header") else "",
    )


def _with_dynamic_overwrite(writer: DataFrameWriter) -> DataFrameWriter:
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
