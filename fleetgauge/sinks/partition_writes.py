"""Append to and overwrite table partitions, and recover from interrupted overwrites."""

import secrets
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import folders
from fleetgauge.runtime import session_defaults

# Marker file listing the partitions being overwritten. Empty when no overwrite is in progress.
_SWAP_MARKER = "_swapping"
# Spark's default timestamp encoding (INT96) has no statistics, which prevents row group pruning by time.
_TIMESTAMP_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class IncompleteTableError(OSError):
    """Raised when an overwrite has removed a partition but has not committed its replacement."""


def add(
    rows: DataFrame, path: str, partitioning: Sequence[str], time: str | None
) -> None:
    """Append files to partitions. A random attempt ID avoids committing files left behind by a failed job."""
    _write(
        rows,
        path,
        partitioning,
        time,
        "append",
        {"mapreduce.job.application.attempt.id": secrets.randbits(31)},
    )


def swap_partitions(
    rows: DataFrame,
    path: str,
    partitioning: Sequence[str],
    time: str | None,
    existing_partitions: Collection[str],
) -> None:
    """Overwrite the partitions present in ``rows``. ``existing_partitions`` lists those that already exist."""
    folders.write_text_file(
        rows.sparkSession, f"{path}/{_SWAP_MARKER}", "\n".join(existing_partitions)
    )
    _write(
        rows,
        path,
        partitioning,
        time,
        "overwrite",
        {"partitionOverwriteMode": "dynamic"},
    )
    folders.write_text_file(rows.sparkSession, f"{path}/{_SWAP_MARKER}")


def check_complete(spark: SparkSession, path: str) -> None:
    if missing := _find_missing_partitions(spark, path):
        raise IncompleteTableError(
            f"{path} lacks {missing[0]}; read again, or rerun the job that was writing it"
        )


def recover_swap(spark: SparkSession, path: str) -> None:
    """Restore missing partitions from a failed job's Spark staging directory. Raises if one has no staged copy."""
    for partition in _find_missing_partitions(spark, path):
        staged_paths = [
            f"{path}/{folder}"
            for folder in folders.glob_paths(
                spark, path, f".spark-staging-*/{partition}"
            )
        ]
        if not staged_paths:
            raise IncompleteTableError(
                f"{path} lacks {partition}, and no copy is left; restore that folder"
            )
        folders.move(
            spark,
            max(
                staged_paths,
                key=lambda folder: folders.get_modification_time_ms(spark, folder),
            ),
            f"{path}/{partition}",
        )


def _find_missing_partitions(spark: SparkSession, path: str) -> list[str]:
    pending_partitions = (
        folders.read_text_file(spark, f"{path}/{_SWAP_MARKER}") or ""
    ).splitlines()
    return [
        partition
        for partition in pending_partitions
        if not folders.exists(spark, f"{path}/{partition}")
    ]


def _write(
    rows: DataFrame,
    path: str,
    partitioning: Sequence[str],
    time: str | None,
    mode: str,
    options: dict,
) -> None:
    """Write Parquet, rebalancing to split large partitions across tasks and sorting by time for data skipping."""
    sorted_df = rows.hint("rebalance", *partitioning).sortWithinPartitions(
        *partitioning, *([time] if time else [])
    )
    with session_defaults(rows.sparkSession, _TIMESTAMP_SETTINGS):
        sorted_df.write.partitionBy(*partitioning).options(
            **options, **folders.NO_LOCAL_CHECKSUMS
        ).parquet(path, mode)
