"""Load readings from exported CSV files.

Each file has its own header, with the timestamp first and the sensors in any order, which Spark's CSV reader cannot
handle in one scan. Lines are therefore split with SQL expressions and mapped to columns using each file's header.
"""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions import evaluate_once
from fleetgauge.functions.numeric import finite_or_null
from fleetgauge.functions.records import DECIMAL_NUMBER
from fleetgauge.periods import Period
from fleetgauge.runtime import checkpoint, empty_dataframe, ensure_min_parallelism
from fleetgauge.schemas import READINGS, TableSpec
from fleetgauge.sensors import SENSORS
from fleetgauge.sources.tables import Source
from fleetgauge.sources.text_lines import number_within_files, read_lines

DEFAULT_DEVICE = "csv"

_NUMERIC_COLUMNS = (*SENSORS, "rssi", "seq")
_COLUMNS = (*_NUMERIC_COLUMNS, "device_id")
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_LOCAL_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
)
_ZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


class CsvFiles(Source):
    """CSV source of readings. ``lines`` has file_id, device_id, line_no, line_text and ``places`` (column indexes)."""

    def __init__(self, lines: DataFrame) -> None:
        super().__init__(lines.sparkSession)
        self._lines = lines

    @classmethod
    def from_table(cls, files: DataFrame) -> Self:
        """Create a source from rows of file_id, device_id and ``csv_text`` (the full file contents)."""
        return cls(
            ensure_min_parallelism(files, "file_id")
            .selectExpr("file_id", "device_id", r"split(csv_text, r'\r?\n') AS lines")
            .selectExpr("*", f"{_column_indexes('lines[0]')} AS places")
            .selectExpr(
                "file_id",
                "device_id",
                "places",
                "posexplode(lines) AS (line_index, line_text)",
            )
            .selectExpr("*", "line_index + 1L AS line_no")
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, device: str | None = None
    ) -> Self:
        """Create a source from the ``.csv`` files under ``path``, using each file's path as its ID.

        Under a ``device=<name>`` directory, as in exports, the device comes from the ``device_id`` column and falls
        back to ``<name>``. All other files are assigned to ``device``.
        """
        device_from_path = "nullif(regexp_extract(file, '/device=([^/]+)/', 1), '')"
        device_from_column = _unquote(
            f"get({_split_cells('line_text')}, places[{_COLUMNS.index('device_id')}])"
        )
        exported_device_id = F.expr(
            f"if({device_from_path} IS NULL, NULL, coalesce({device_from_column}, try_url_decode({device_from_path})))"
        )
        return cls(
            number_within_files(read_lines(spark, path, "*.csv"))
            .selectExpr("*", f"{_column_indexes('first_line')} AS places")
            .withColumn("device_id", F.coalesce(exported_device_id, F.lit(device)))
            .selectExpr(
                "file AS file_id", "device_id", "line_no", "line_text", "places"
            )
        )

    def parsed(self) -> DataFrame:
        """Return one typed row per line with a valid timestamp.

        Invalid or non-finite numbers become null. Timestamps without a time zone are read as UTC.
        """
        timestamp_expr = rf"""CASE
            WHEN time_cell RLIKE r'{_LOCAL_TIME_PATTERN}{_ZONE_PATTERN}\z' THEN time_cell
            WHEN time_cell RLIKE r'{_LOCAL_TIME_PATTERN}\z' THEN concat(time_cell, 'Z')
        END"""
        numeric_exprs = (
            rf"double(regexp_substr(trim({name}_cell), r'\A{DECIMAL_NUMBER}\z')) AS {name}"
            for name in _NUMERIC_COLUMNS
        )
        return (
            self._lines.filter("line_no > 1")
            .selectExpr("*", f"{_split_cells('line_text')} AS cells")
            .selectExpr(
                "*",
                f"{_unquote('cells[0]')} AS time_cell",
                *(
                    f"{_unquote(f'get(cells, places[{index}])')} AS {name}_cell"
                    for index, name in enumerate(_NUMERIC_COLUMNS)
                ),
            )
            .selectExpr(
                "*",
                evaluate_once(f"try_cast({timestamp_expr} AS TIMESTAMP) AS event_time"),
                *numeric_exprs,
            )
            .filter("event_time IS NOT NULL")
            .selectExpr(
                "file_id",
                "line_no",
                f"coalesce(device_id, '{DEFAULT_DEVICE}') AS device_id",
                "event_time",
                *(f"{finite_or_null(name)} AS {name}" for name in (*SENSORS, "rssi")),
                "try_cast(seq AS BIGINT) AS seq",
            )
        )

    def _rows(self, spec: TableSpec, period: Period) -> DataFrame:
        """Parse and checkpoint the rows, because jobs scan their input more than once."""
        if spec.name != READINGS.name:
            return empty_dataframe(self.spark, spec.types)
        readings = self.parsed().selectExpr(
            "struct(file_id, line_no) AS write_id", "* EXCEPT (file_id, line_no)"
        )
        return checkpoint(readings.filter(period.covers(spec.time)))


def _split_cells(line: str) -> str:
    """Build SQL that splits a line into cells, preserving quotes. Only lines with quotes need the slower regex."""
    quote_aware_split = f"""regexp_extract_all(concat(',', {line}), r',((?:"{_QUOTED_TEXT_PATTERN}"?)?[^,]*)', 1)"""
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def _unquote(cell: str) -> str:
    unquoted = rf"""regexp_replace({cell}, r'\A"({_QUOTED_TEXT_PATTERN})"?', '$1')"""
    return f"""if(startswith({cell}, '"'), replace({unquoted}, '""', '"'), {cell})"""


def _column_indexes(header: str) -> str:
    """Build SQL for each expected column's header index, or null if missing. Index 0 is always the timestamp."""
    column_names = f"transform({_split_cells(header)}, (cell, index) -> if(index = 0, '', {_unquote('cell')}))"
    return f"transform(array{_COLUMNS}, name -> nullif(array_position({column_names}, name), 0) - 1)"
