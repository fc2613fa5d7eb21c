"""Read the JSON Lines point log that the collector writes when it runs without a store."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions import evaluate_once
from fleetgauge.functions.json_values import (
    integer_of,
    build_object_schema,
    number_of,
    text_of,
    with_parsed_json,
)
from fleetgauge.functions.temporal import try_epoch_millis
from fleetgauge.operators.series import drop_empty_columns
from fleetgauge.periods import ALL_TIME, Period
from fleetgauge.runtime import checkpoint, ensure_min_parallelism
from fleetgauge.schemas import (
    POINT_FIELDS,
    POINT_TAGS,
    READINGS,
    TableSpec,
    get_field_types,
)
from fleetgauge.sources.tables import Source
from fleetgauge.sources.text_lines import read_lines

_PARSER_BY_TYPE = {"bigint": integer_of, "double": number_of, "string": text_of}


class PointLog(Source):
    """Source that parses points from ``lines``, which has ``line_text`` and a sortable ``line_no``."""

    def __init__(self, lines: DataFrame) -> None:
        super().__init__(lines.sparkSession)
        self._lines = ensure_min_parallelism(lines, "line_no")

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str) -> Self:
        return cls(read_lines(spark, path))

    def points(self) -> DataFrame:
        """Return one flattened, typed row per valid line. Values of an unexpected JSON type become null.

        Out-of-range timestamps also become null, which excludes those points from every period and table.
        """
        field_exprs = {
            name: f"{_PARSER_BY_TYPE[data_type](f'fields.{name}')} AS {name}"
            for name, data_type in POINT_FIELDS.items()
        }
        reading_exprs = [field_exprs.pop(name) for name in get_field_types(READINGS)]
        return (
            self._intact(build_object_schema(*POINT_FIELDS))
            .selectExpr("*", evaluate_once(*reading_exprs))
            .selectExpr(
                "* EXCEPT (line_text, fields)", evaluate_once(*field_exprs.values())
            )
        )

    def select(
        self, measurement: str, period: Period = ALL_TIME, device: str | None = None
    ) -> DataFrame:
        """Return a measurement's points within ``period`` in time order, dropping columns that are all null."""
        points = (
            self.points()
            .filter(F.col("measurement") == measurement)
            .filter(period.covers("event_time"))
        )
        filtered_df = checkpoint(
            points if device is None else points.filter(F.col("device_id") == device)
        )
        sort_columns = ["event_time", "line_no"]
        return (
            drop_empty_columns(filtered_df, keep=sort_columns)
            .orderBy(sort_columns)
            .drop("line_no")
        )

    def usage(self, spec: TableSpec) -> DataFrame:
        """Return a measurement's usage statistics, with ``disk_bytes`` as the total size of its log lines."""
        lines = self.outlines().filter(F.col("measurement") == spec.name)
        total_bytes_df = lines.selectExpr("coalesce(sum(line_bytes + 1), 0)")
        return super().usage(spec).withColumn("disk_bytes", total_bytes_df.scalar())

    def outlines(self) -> DataFrame:
        """Return one row per valid line with its size and the names of its non-null fields, including unknown ones."""
        return self._intact("map<string, variant>").selectExpr(
            "* EXCEPT (line_text, fields)",
            "octet_length(line_text) AS line_bytes",
            "map_keys(map_filter(fields, (name, value) -> NOT is_variant_null(value))) AS field_names",
        )

    def _intact(self, fields_schema: str) -> DataFrame:
        """Parse the log, skipping lines that are blank, truncated, concatenated or missing a required key."""
        schema = f"struct<measurement: variant, tags: {build_object_schema(*POINT_TAGS)}, fields: {fields_schema}, time_ms: variant>"
        return (
            with_parsed_json(self._lines, "line_text", schema)
            .selectExpr(
                "*",
                f"{text_of('body.measurement')} AS measurement",
                f"{integer_of('body.time_ms')} AS millis",
            )
            .filter("measurement IS NOT NULL AND millis IS NOT NULL")
            .filter("body.tags IS NOT NULL AND body.fields IS NOT NULL")
            .selectExpr(
                "line_no",
                "measurement",
                f"{try_epoch_millis('millis')} AS event_time",
                *(f"{text_of(f'body.tags.{name}')} AS {name}" for name in POINT_TAGS),
                "line_text",
                "body.fields",
            )
        )

    def _rows(self, spec: TableSpec, period: Period) -> DataFrame:
        """Parse and checkpoint the rows, because jobs scan their input more than once."""
        points = self.points().filter(
            f"measurement = '{spec.name}' AND device_id IS NOT NULL AND event_time IS NOT NULL"
        )
        column_mapping = dict(
            zip(points.columns, points.columns, strict=True), write_id="line_no"
        )
        column_exprs = (
            f"{column_mapping.get(name, f'CAST(NULL AS {data_type})')} AS {name}"
            for name, data_type in spec.types.items()
        )
        return checkpoint(
            points.selectExpr(*column_exprs).filter(period.covers(spec.time))
        )
