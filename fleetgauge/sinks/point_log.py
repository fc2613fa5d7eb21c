"""Write points to a JSON Lines log, the collector's output when it runs without a store."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from fleetgauge.functions.records import encode_record
from fleetgauge.schemas import POINT_TAGS, TableSpec, get_field_types
from fleetgauge.sinks.exports import idempotent_writer


def to_point_log_lines(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Serialize each row as JSON in ``line_text``, omitting nulls. ``lp`` holds the same point in line protocol."""
    tags = [name for name in POINT_TAGS if name in spec.types]
    fields = get_field_types(spec)
    epoch_ms = f"unix_millis({spec.time})"
    return df.selectExpr(f"""to_json(struct(
            'raw' AS bucket,
            '{spec.name}' AS measurement,
            struct({", ".join(tags)}) AS tags,
            struct({", ".join(fields)}) AS fields,
            {epoch_ms} AS time_ms,
            {encode_record(spec.name, tags, fields, epoch_ms)} AS lp
        ), map('ignoreNullFields', 'true')) AS line_text""")


def write_point_log(
    tables: Iterable[tuple[TableSpec, DataFrame]], path: str, load: str
) -> None:
    """Write rows from multiple tables to the log, replacing any earlier output for the same ``load``."""
    lines_df = reduce(
        DataFrame.union, (to_point_log_lines(df, spec) for spec, df in tables)
    )
    idempotent_writer(lines_df, load).text(path)
