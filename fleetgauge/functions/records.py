"""Encode and parse line protocol records: ``measurement,tag=value,... field=value,... epoch_ms``.

Commas, spaces and ``=`` in tag values are backslash-escaped. Integers have an ``i`` suffix, strings are double-quoted
with quotes and backslashes escaped, and all other numbers are doubles.
"""

from collections.abc import Mapping, Sequence

from fleetgauge.functions.numeric import finite_or_null

DECIMAL_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+"

_KEY = r"[^,= ]++"
_TAG_VALUE = r"(?:\\[,= ]|[^,= ])*+"
_FIELD_VALUE = rf'(?:[+-]?[0-9]++i|{DECIMAL_NUMBER}|"(?:[^"\\]++|\\.)*+")'
_FIELD = f"{_KEY}={_FIELD_VALUE}"
_SERIES_KEY = f"[^, ]++(?:,{_KEY}={_TAG_VALUE})*+"
_RECORD = rf"(?s)\A({_SERIES_KEY}) {_FIELD}(?:,{_FIELD})*+ -?[0-9]++\z"


def extract_series_key(record: str) -> str:
    """Extract the series key (measurement and tags), or an empty string if the record is malformed."""
    return f"regexp_extract({record}, r'{_RECORD}', 1)"


def extract_tag(series_key: str, name: str) -> str:
    """Extract the unescaped value of the last tag with this name, or an empty string if there is none."""
    values = rf"regexp_extract_all({series_key}, r'(?<!\\),{name}=({_TAG_VALUE})', 1)"
    return rf"regexp_replace(coalesce(try_element_at({values}, -1), ''), r'\\([,= ])', '$1')"


def split_fields(field_list: str) -> str:
    """Split a well-formed field list into an array of ``key=value`` strings."""
    return f"regexp_extract_all({field_list}, r'(?s){_FIELD}', 0)"


def field_name(field: str) -> str:
    return f"substring_index({field}, '=', 1)"


def decode_field(field: str) -> str:
    """Parse ``key=value`` into a struct of field_name, number_value, text_value and integer (null for other types)."""
    value = f"substr({field}, instr({field}, '=') + 1)"
    unquoted = rf"""regexp_replace(substr({value}, 2, length({value}) - 2), r'\\(["\\])', '$1')"""
    return f"""struct(
        {field_name(field)} AS field_name,
        if(endswith({field}, '"'), NULL, double(trim(TRAILING 'i' FROM {value}))) AS number_value,
        if(endswith({field}, '"'), {unquoted}, NULL) AS text_value,
        if(endswith({field}, 'i'), try_cast(trim(TRAILING 'i' FROM {value}) AS BIGINT), NULL) AS integer)"""


def _encode_tag(name: str) -> str:
    """Encode a tag as ``name=value``, padding a trailing backslash with a space so it cannot escape the separator."""
    value = rf"if(endswith({name}, '\\'), concat({name}, ' '), nullif({name}, ''))"
    return rf"concat('{name}=', regexp_replace({value}, '[,= ]', r'\\$0'))"


def _encode_field(name: str, data_type: str) -> str:
    exprs_by_type = {
        "bigint": f"{name}, 'i'",
        "double": finite_or_null(name),
        "string": rf"""'"', regexp_replace({name}, r'["\\]', r'\\$0'), '"'""",
    }
    return f"concat('{name}=', {exprs_by_type[data_type]})"


def encode_record(
    measurement: str, tags: Sequence[str], fields: Mapping[str, str], epoch_ms: str
) -> str:
    """Encode a row as a record, omitting empty tags and null or non-finite fields, which the format cannot represent."""
    tag_exprs = ", ".join(_encode_tag(name) for name in sorted(tags))
    field_exprs = ", ".join(
        _encode_field(name, data_type) for name, data_type in sorted(fields.items())
    )
    return f"concat(concat_ws(',', '{measurement}', {tag_exprs}), ' ', concat_ws(',', {field_exprs}), ' ', {epoch_ms})"
