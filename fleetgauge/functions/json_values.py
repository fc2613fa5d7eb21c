"""Strict, type-aware JSON parsing built on Spark's VARIANT type.

Validation must distinguish ``7`` from ``7.0``, ``"7"`` and ``true``, and a missing key from a null value.
``from_json`` loses these distinctions, so fields are kept as variants and type-checked before they are cast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import evaluate_once
from fleetgauge.functions.json_fallback import rewrite_all

_UNNESTED_OBJECT = r"\A\{[^}]*\}\z"


def with_parsed_json(df: DataFrame, json_expr: str, schema: str) -> DataFrame:
    """Add ``is_json`` (whether ``json_expr`` is exactly one JSON value) and ``body`` (that value cast to ``schema``).

    ``body`` is null if the input is invalid JSON or does not match the schema. For duplicate keys, the last value is
    kept. Firmware emits NaN or +/-Infinity for a failed sensor; NaN is parsed as null and infinities as numbers.

    Spark's parser stops after the first value and ignores the rest. To detect trailing content, the input is parsed
    as the first element of an array, followed by its own hash as a sentinel: trailing content shifts or corrupts the
    sentinel. Only strings that Spark rejects are sent to the Python fallback, which normalises the valid ones.
    """

    def parse_with_sentinel(col_name: str) -> str:
        return f"try_parse_json(concat('[', {col_name}, ',', _seal, ']'))"

    sentinel_matches = "try_variant_get(_sealed, '$[1]', 'bigint') <=> _seal"
    return (
        df.selectExpr("*", f"{json_expr} AS _text")
        .selectExpr("*", "xxhash64(_text) AS _seal")
        .selectExpr("*", f"{parse_with_sentinel('_text')} AS _parsed")
        .withColumn(
            "_rewritten",
            F.arrow_udf(rewrite_all, "string")(
                F.expr("if(_parsed IS NULL, _text, NULL)")
            ),
        )
        .selectExpr(
            "*", f"coalesce(_parsed, {parse_with_sentinel('_rewritten')}) AS _sealed"
        )
        .selectExpr("*", f"{sentinel_matches} AS _intact")
        .selectExpr(
            *df.columns,
            evaluate_once(
                "_intact AS is_json",
                f"if(_intact, try_variant_get(_sealed, '$[0]', '{schema}'), NULL) AS body",
            ),
        )
    )


def with_flat_json(df: DataFrame, json_expr: str, schema: str) -> DataFrame:
    """Add ``flat``: the ``schema`` fields if ``json_expr`` is a single flat object with exactly those types, else null.

    This is the fast path for typical messages; only the remaining rows need ``with_parsed_json``.
    Requiring the only closing brace to be the last character rules out trailing content.
    """
    strict_options = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_failed'"
    is_flat_object = f"{json_expr} RLIKE r'{_UNNESTED_OBJECT}'"
    parse_expr = f"if({is_flat_object}, from_json({json_expr}, '{schema}, _failed string', map({strict_options})), NULL)"
    return df.selectExpr("*", f"{parse_expr} AS _attempt").selectExpr(
        *df.columns,
        evaluate_once("if(_attempt._failed IS NULL, _attempt, NULL) AS flat"),
    )


def build_object_schema(*field_names: str) -> str:
    """Build a struct schema that reads only the given keys of a JSON object, each as a variant."""
    return f"struct<{', '.join(f'{name}: variant' for name in field_names)}>"


def _has_type(value: str, *type_names: str) -> str:
    """Check whether a variant has one of the given types.

    Types render as BIGINT, DECIMAL(4,2), OBJECT<...> and so on; a three-letter prefix is enough to distinguish them.
    """
    return f"contains('{' '.join(name[:3] for name in type_names)}', substr(schema_of_variant({value}), 1, 3))"


def text_of(value: str) -> str:
    """Return the value if it is a JSON string, otherwise null."""
    return f"if({_has_type(value, 'STRING')}, CAST({value} AS STRING), NULL)"


def integer_of(value: str) -> str:
    """Return the value if it is a JSON integer (no fraction or exponent) that fits in 64 bits, otherwise null."""
    return f"if({_has_type(value, 'BIGINT')}, try_cast({value} AS BIGINT), NULL)"


def number_of(value: str, as_type: str = "DOUBLE") -> str:
    """Return the value cast to ``as_type`` if it is a JSON number, otherwise null."""
    return f"if({_has_type(value, 'BIGINT', 'DECIMAL', 'DOUBLE')}, try_cast({value} AS {as_type}), NULL)"


def is_text_or_container(value: str) -> str:
    return _has_type(value, "STRING", "ARRAY", "OBJECT")
