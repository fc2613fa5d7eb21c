"""Parse records that a gateway buffered during a store outage, one JSON string per line."""

from pyspark.sql import DataFrame

from fleetgauge.functions import exprs, evaluate_once, records
from fleetgauge.functions.json_values import text_of, with_parsed_json
from fleetgauge.functions.temporal import try_epoch_millis
from fleetgauge.runtime import ensure_min_parallelism
from fleetgauge.schemas import BUFFERED_POINTS, POINT_TAGS, TableSpec, get_field_types


def parse_buffered_points(lines: DataFrame) -> DataFrame:
    """Return one row per point with its decoded ``fields``, skipping malformed lines.

    Points are deduplicated by keeping the last line; fields from earlier lines are not merged in.
    If the record's time is not a valid timestamp, ``event_time`` is null and ``undated_record`` holds the raw record.
    """
    parsed_df = (
        with_parsed_json(
            ensure_min_parallelism(lines, "line_no"), "line_text", "variant"
        )
        .selectExpr("line_no", f"{text_of('body')} AS record")
        .selectExpr(
            "*",
            evaluate_once(f"{records.extract_series_key('record')} AS head"),
            "substring_index(record, ' ', -1) AS millis",
        )
        .filter("head <> ''")
        .selectExpr(
            "line_no",
            "substring_index(head, ',', 1) AS measurement",
            *(f"{records.extract_tag('head', name)} AS {name}" for name in POINT_TAGS),
            f"{try_epoch_millis('try_cast(millis AS BIGINT)')} AS event_time",
            "if(event_time IS NULL, record, NULL) AS undated_record",
            "substr(record, length(head) + 2, length(record) - length(head) - length(millis) - 2) AS field_list",
        )
    )
    has_later_duplicate = "array_contains(slice(fields.field_name, index + 2, size(fields)), field.field_name)"
    return (
        parsed_df.groupBy(*BUFFERED_POINTS.key, "undated_record")
        .agg(*exprs(f"{records.split_fields('max_by(field_list, line_no)')} AS items"))
        .selectExpr(
            "*", f"transform(items, item -> {records.decode_field('item')}) AS fields"
        )
        .selectExpr(
            "* EXCEPT (items, fields)",
            f"filter(fields, (field, index) -> NOT {has_later_duplicate}) AS fields",
        )
    )


def as_table_rows(points: DataFrame, spec: TableSpec) -> DataFrame:
    """Project one measurement's buffered points onto its table schema, dropping fields outside that schema.

    Buffered records do not identify their source message, so readings get the lowest ``write_id``.
    """
    measurement_df = points.filter(f"measurement = '{spec.name}'").selectExpr(
        "*", "0L AS write_id"
    )

    def build_column_expr(name: str, data_type: str) -> str:
        if name in measurement_df.columns:
            return name
        if name not in get_field_types(spec):
            return f"CAST(NULL AS {data_type}) AS {name}"
        field = f"get(fields, int(array_position(fields.field_name, '{name}')) - 1)"
        expr_by_type = {
            "string": f"{field}.text_value",
            "double": f"{field}.number_value",
            "bigint": f"coalesce({field}.integer, try_cast({field}.number_value AS BIGINT))",
        }
        return f"{expr_by_type[data_type]} AS {name}"

    return measurement_df.selectExpr(
        *(build_column_expr(name, data_type) for name, data_type in spec.types.items())
    )
