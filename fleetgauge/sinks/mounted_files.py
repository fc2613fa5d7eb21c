"""Write one directory per device on a mounted file system.

Without its native library, Hadoop spawns a ``chmod`` process for every local file and directory it creates, which
takes far longer than writing a few lines per device. Spark still handles shuffling, sorting and formatting.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fleetgauge import folders

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_per_device(
    df: DataFrame, line_expr: str, folder: str, extension: str, header: str = ""
) -> None:
    """Write each row using the SQL expression ``line_expr``, in the same layout as ``partitionBy("device")``.

    ``df`` must be sorted by ``device``. ``folder`` must be new and mounted at the same path on all executors.
    """
    lines_df = df.selectExpr(
        f"coalesce(device, '{_NULL_PARTITION}') AS device",
        f"binary(concat({line_expr}, '\\n')) AS line",
    )
    write_partition = partial(
        _write_task, folder=folder, extension=extension, header=header.encode()
    )
    lines_df.mapInArrow(write_partition, "device string").write.format("noop").mode(
        "append"
    ).save()
    folders.write_text_file(df.sparkSession, f"file:{folder}/_SUCCESS")


def _write_task(
    batches: Iterator[pa.RecordBatch], folder: str, extension: str, header: bytes
) -> Iterator:
    """Write each device's lines to a temporary file and rename it once complete.

    All attempts of a task use the same final file name, so retries are idempotent.
    """
    task_context = TaskContext.get()
    file_name = f"part-{task_context.partitionId():05d}.{extension}"
    columns = (
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        for batch in batches
    )
    pairs = (
        pair for devices, lines in columns for pair in zip(devices, lines, strict=True)
    )
    for device, device_rows in groupby(pairs, itemgetter(0)):
        temp_path = Path(
            folder, f"device={device}", f".{file_name}.{task_context.taskAttemptId()}"
        )
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        with temp_path.open("wb") as file:
            file.write(header)
            file.writelines(map(itemgetter(1), device_rows))
        temp_path.replace(temp_path.with_name(file_name))
    return iter(())
