"""Queries on stored data in long format, which has one row per point and numeric field."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetgauge.functions import exprs
from fleetgauge.functions.numeric import snap_to_zero, finite_or_null
from fleetgauge.functions.temporal import utc_date, window_start
from fleetgauge.operators.resampling import add_empty_windows
from fleetgauge.periods import rule_seconds
from fleetgauge.runtime import broadcast_if_small, checkpoint
from fleetgauge.schemas import (
    FIELD_SERIES_KEYS,
    FIELD_VALUES,
    POINT_FIELDS,
    TableSpec,
    get_field_types,
)

NUMERIC_FIELDS = tuple(
    name for name, dtype in POINT_FIELDS.items() if dtype != "string"
)

# 2**14 registers give a HyperLogLog sketch a standard error of 0.8 %.
_SKETCH_BITS = 14
_POINT_KEYS = ("device_id", "series_tag", "event_time")
_SERIES_KEYS = ("device_id", "series_tag", "field_name")
_VALUE_COLUMN_BY_TYPE = {
    "string": "text_value",
    "bigint": "integer_value",
    "double": "number_value",
}


def to_field_values(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Unpivot a raw table to long format, with one row per non-null numeric field."""
    map_entries = ", ".join(
        f"'{name}', double({name})"
        for name in get_field_types(spec)
        if name in NUMERIC_FIELDS
    )
    return (
        rows.selectExpr(
            "device_id",
            f"'{spec.name}' AS measurement",
            f"{'kind' if 'kind' in spec.types else 'ts_source'} AS series_tag",
            "event_time",
            f"explode(map({map_entries})) AS (field_name, field_value)",
        )
        .filter("field_value IS NOT NULL")
        .select(FIELD_VALUES.columns)
    )


def pivot_to_points(values_df: DataFrame) -> DataFrame:
    """Pivot to one wide row per point, with a fixed schema regardless of which fields are present."""
    pivot_aggs = (
        f"max(if(field_name = '{name}', field_value, NULL)) AS {name}"
        for name in NUMERIC_FIELDS
    )
    return values_df.groupBy(
        "device_id", "measurement", "series_tag", "event_time"
    ).agg(*exprs(*pivot_aggs))


def drop_empty_columns(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop all-null columns, except those in ``keep``. Eagerly counts non-null values in a single pass."""
    non_null_counts = rows.selectExpr(
        *(f"count(`{name}`)" for name in rows.columns)
    ).first()
    empty_cols = {
        name
        for name, count in zip(rows.columns, non_null_counts, strict=True)
        if not count
    }
    return rows.drop(*empty_cols.difference(keep))


def unpivot_non_empty_columns(
    rows: DataFrame, group_cols: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per cell, omitting columns that are all null within a group.

    This is the per-group equivalent of ``drop_empty_columns``, in long format because groups retain different columns.
    Rows are grouped by ``group_cols`` with null-safe equality. Those columns and the ones in ``keep`` are passed
    through; the rest become ``column_name`` and, by type, ``text_value``, ``integer_value`` or ``number_value``.
    """
    dtypes = dict(rows.drop(*group_cols, *keep).dtypes)
    keyed_df = rows.selectExpr("*", f"struct({', '.join(group_cols)}) AS _selection")
    non_empty_expr = (
        f"array({', '.join(f'count({name}) > 0' for name in dtypes)}) AS _in_use"
    )
    non_empty_flags_df = checkpoint(
        keyed_df.groupBy("_selection").agg(*exprs(non_empty_expr))
    )

    def build_cell_struct(name: str) -> str:
        value_exprs = (
            f"{dtype}({name if dtype == dtypes[name] else 'NULL'}) AS {alias}"
            for dtype, alias in _VALUE_COLUMN_BY_TYPE.items()
        )
        return f"struct('{name}' AS column_name, {', '.join(value_exprs)})"

    return (
        keyed_df.join(
            broadcast_if_small(non_empty_flags_df, non_empty_flags_df.count()),
            "_selection",
        )
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(build_cell_struct, dtypes))})) AS (_place, _cell)",
        )
        .filter("_in_use[_place]")
        .select(*group_cols, *keep, "_cell.*")
    )


def downsample(
    values_df: DataFrame,
    rule: str = "10s",
    label: str = "stop",
    empty_windows: bool = True,
) -> DataFrame:
    """Compute the count and mean of each series' finite values per window, labelled by its ``start`` or ``stop``."""
    if label not in ("start", "stop"):
        raise ValueError(f"label must be 'start' or 'stop', not {label!r}")
    window_seconds = rule_seconds(rule)
    means_df = (
        values_df.filter(f"{finite_or_null('field_value')} IS NOT NULL")
        .distinct()
        .groupBy(
            *FIELD_SERIES_KEYS,
            *exprs(f"{window_start('event_time', window_seconds)} AS window_start"),
        )
        .agg(
            *exprs("count(*) AS n", f"{snap_to_zero('avg(field_value)')} AS mean_value")
        )
    )
    if empty_windows:
        means_df = add_empty_windows(means_df, FIELD_SERIES_KEYS, rule, ["n"])
    boundary_expr = f"timestamp_seconds(unix_seconds(window_start) + {window_seconds if label == 'stop' else 0})"
    return means_df.selectExpr(
        *FIELD_SERIES_KEYS, f"{boundary_expr} AS window_{label}", "n", "mean_value"
    )


def last_values(values_df: DataFrame) -> DataFrame:
    """Return the latest value of each series."""
    return values_df.groupBy(*FIELD_SERIES_KEYS).agg(
        *exprs(
            "max(event_time) AS last_time",
            "max_by(field_value, event_time) AS last_value",
        )
    )


def value_counts(values_df: DataFrame) -> DataFrame:
    """Compute exact distinct counts of values, points and series per measurement."""
    distinct_df = values_df.select(*FIELD_VALUES.key).distinct()
    point_counts_df = (
        distinct_df.groupBy("measurement", *_POINT_KEYS)
        .count()
        .groupBy("measurement")
        .agg(*exprs("sum(count) AS n_values", "count(*) AS n_points"))
    )
    series_counts_df = (
        values_df.select(*FIELD_SERIES_KEYS)
        .distinct()
        .groupBy("measurement")
        .agg(*exprs("count(*) AS n_series"))
    )
    return point_counts_df.join(series_counts_df, "measurement")


def approximate_cardinality(values_df: DataFrame) -> DataFrame:
    """Estimate distinct devices, series and points per measurement and UTC day.

    The ``all`` period merges the daily HyperLogLog sketches.
    """
    keys_by_entity = {
        "devices": ("device_id",),
        "series": _SERIES_KEYS,
        "points": _POINT_KEYS,
    }
    sketch_aggs = (
        f"hll_sketch_agg(xxhash64({', '.join(columns)}), {_SKETCH_BITS}) AS {name}"
        for name, columns in keys_by_entity.items()
    )
    daily_df = values_df.groupBy(
        "measurement", *exprs(f"{utc_date('event_time')} AS day")
    ).agg(*exprs("count(*) AS n_rows", *sketch_aggs))
    estimate_aggs = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
        for name in keys_by_entity
    )
    return (
        daily_df.selectExpr("*", "explode(array(string(day), 'all')) AS period")
        .groupBy("measurement", "period")
        .agg(*exprs("sum(n_rows) AS n_rows", *estimate_aggs))
    )
