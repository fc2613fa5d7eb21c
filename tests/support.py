"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.large_groups import MAX_GROUP_ROWS_SETTING
from fleetgauge.operators.slices import SLICE_SECONDS_SETTING
from fleetgauge.schemas import TableSpec

START = datetime(2025, 3, 9, 5, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def create_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in spec.types.items()}),
    )


def create_dataframe(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(create_arrow_table(spec, rows))


def write_table(folder: Path, spec: TableSpec, rows: Iterable[Mapping]) -> str:
    pq.write_table(create_arrow_table(spec, rows), folder / f"{spec.name}.parquet")
    return str(folder)


def read_table(folder: str, spec: TableSpec) -> list[dict]:
    return pq.read_table(f"{folder}/{spec.name}.parquet").to_pylist()


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def rows_to_dicts(rows: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    """Convert rows to dictionaries, normalizing timestamps to UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def column(df: DataFrame, name: str, *order_by: str) -> list:
    return [
        row[name]
        for row in sorted(
            rows_to_dicts(df), key=lambda row: [row[key] for key in order_by or (name,)]
        )
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping],
    expected: DataFrame | pa.Table | Iterable[Mapping],
) -> None:
    """Assert that the rows are equal as multisets, comparing doubles within a tolerance."""
    actual_rows, expected_rows = (
        sorted(rows_to_dicts(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert left.keys() == right.keys()
        differences = {
            name: (left[name], right[name])
            for name in left
            if not _values_equal(left[name], right[name])
        }
        assert not differences, f"{differences} in {left}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def force_large_group_paths(
    spark: SparkSession, group_rows: int = 40, slice_seconds: int = 47
):
    """Return a context manager that forces small inputs through the large-group code paths."""
    return session_settings(
        spark,
        {MAX_GROUP_ROWS_SETTING: group_rows, SLICE_SECONDS_SETTING: slice_seconds},
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-8) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def _sort_key(row: Mapping) -> tuple[str, str]:
    values = [row[name] for name in sorted(row)]
    exact_values = [
        value for value in values if value is not None and not isinstance(value, float)
    ]
    return repr(exact_values), repr(
        [
            round(value, 5) + 0.0 if isinstance(value, float) else None
            for value in values
        ]
    )
