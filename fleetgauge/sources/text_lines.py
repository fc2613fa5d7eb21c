"""Read directories of text files line by line, so that large files can be split across tasks."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions import exprs
from fleetgauge.runtime import checkpoint


def read_lines(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read each line under ``path`` as ``line_text``, with a ``line_no`` struct that sorts by file and position."""
    lines = spark.read.text(path, recursiveFileLookup=True, pathGlobFilter=pattern)
    position_fields = "_metadata.file_path AS file, _metadata.file_block_start AS block, monotonically_increasing_id() AS place"
    return lines.selectExpr(
        f"struct({position_fields}) AS line_no", "value AS line_text"
    )


def number_within_files(lines: DataFrame) -> DataFrame:
    """Convert ``read_lines`` output to ``file``, a 1-based ``line_no`` per file, ``line_text`` and ``first_line``."""
    indexed_lines = checkpoint(lines.select("line_no.*", "line_text"))
    file_window = "(PARTITION BY file ORDER BY block)"
    block_offsets = (
        indexed_lines.groupBy("file", "block")
        .agg(
            *exprs(
                "count(*) AS size",
                "min(place) AS first_place",
                "min_by(line_text, place) AS opening",
            )
        )
        .selectExpr(
            "file",
            "block",
            f"sum(size) OVER {file_window} - size + 1 - first_place AS shift",
            f"first(opening) OVER {file_window} AS first_line",
        )
    )
    return indexed_lines.join(block_offsets, ["file", "block"]).selectExpr(
        "file", "place + shift AS line_no", "line_text", "first_line"
    )
