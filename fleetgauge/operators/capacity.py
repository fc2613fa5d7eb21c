"""Storage usage metrics and capacity forecasts."""

from pyspark.sql import DataFrame

from fleetgauge.functions import exprs
from fleetgauge.functions.temporal import seconds_between, window_start
from fleetgauge.schemas import UNKNOWN_DEVICE, TableSpec, get_field_types

_SECONDS_PER_DAY = 86400
_VALUES_PER_READING = 10


def compute_table_usage(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row with a table's point count, non-null field value count and total input file size in bytes.

    The size is null if the rows are not backed by files.
    """
    file_cols = (
        ["_metadata.file_path", "_metadata.file_size"]
        if df.inputFiles()
        else ["bigint(NULL) AS file_size"]
    )
    file_stats = df.groupBy(*exprs(*file_cols)).agg(
        *exprs(
            "count(*) AS points",
            f"{' + '.join(f'count({name})' for name in get_field_types(spec))} AS field_values",
        )
    )
    count_exprs = (
        f"coalesce(sum({name}), 0) AS {name}" for name in ("points", "field_values")
    )
    return file_stats.selectExpr(
        *count_exprs, "if(count(*) = 0, 0, sum(file_size)) AS disk_bytes"
    )


def count_rows_per_day(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the table name and row count ``n`` for each UTC day."""
    day_expr = f"{window_start(spec.time, _SECONDS_PER_DAY)} AS day_start"
    return df.groupBy(*exprs(f"'{spec.name}' AS table_name", day_expr)).agg(
        *exprs("count(*) AS n")
    )


def compute_log_usage(point_metadata: DataFrame) -> DataFrame:
    """Aggregate point log metadata into point counts, byte totals and field names per measurement and device."""
    device_expr = f"coalesce(device_id, '{UNKNOWN_DEVICE}') AS device_id"
    field_set_stats = point_metadata.groupBy(
        "measurement", *exprs(device_expr), "field_names"
    ).agg(
        *exprs(
            "count(*) AS points",
            "sum(line_bytes) AS line_bytes",
            "max(event_time) AS last_time",
        )
    )
    exploded_fields = field_set_stats.selectExpr(
        "*", "posexplode_outer(field_names) AS (place, field_name)"
    )
    return exploded_fields.groupBy("measurement", "device_id").agg(
        *exprs(
            *(
                f"sum(if(place > 0, 0, {name})) AS {name}"
                for name in ("points", "line_bytes")
            ),
            "array_join(sort_array(collect_set(field_name)), ',') AS field_names",
            "max(last_time) AS last_time",
        )
    )


def forecast_storage(readings: DataFrame, retention_days: int) -> DataFrame:
    """Project each device's row and field value counts over the retention period from its average write rate."""
    elapsed = f"greatest({seconds_between('min(event_time)', 'max(event_time)')}, 1D)"
    return (
        readings.groupBy("device_id")
        .agg(*exprs("count(*) AS readings", f"{elapsed} AS elapsed_s"))
        .filter("readings > 1")
        .selectExpr(
            "*",
            "readings / elapsed_s AS rate_per_s",
            f"rate_per_s * {_SECONDS_PER_DAY} AS rows_per_day",
            f"rows_per_day * {retention_days:d} AS rows_retained",
            f"rows_retained * {_VALUES_PER_READING} AS values_retained",
        )
    )
