"""Python fallback parser for the few strings that Spark's JSON parser rejects.

Spark rejects some valid JSON: duplicate keys, numbers over 1,000 digits, keys over 50,000 characters and nesting
deeper than 1,000 levels. Such input is rewritten to fit those limits, preserving the fields near the top level.
"""

import json
import math
import re

import pyarrow as pa
import pyarrow.compute as pc

_MAX_DEPTH = 100
_MAX_KEY_CHARS = 20_000
_MAX_INTEGER_CHARS = 20
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]', re.DOTALL)


def rewrite_all(texts: pa.Array) -> pa.Array:
    """Normalise each JSON string, returning null for invalid JSON. Null inputs incur no per-row Python overhead."""
    normalised = pa.array(
        map(_normalise_json, texts.drop_null().to_pylist()), texts.type
    )
    return pc.replace_with_mask(texts, texts.is_valid(), normalised)


def _normalise_json(text: str) -> str | None:
    try:
        return _dump([_load(fragment) for fragment in _split_by_depth(text)][-1])
    except ValueError:
        return None


def _split_by_depth(text: str) -> list[str]:
    """Split JSON text into fragments every ``_MAX_DEPTH`` nesting levels.

    Each extracted fragment is replaced with ``[]`` in its parent. The outermost fragment is returned last.
    """
    fragments, stack, depth, offset = [], [[]], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        is_opening = token[0] in "[{"
        is_closing = token[0] in "]}"
        depth += is_opening
        if (is_opening or is_closing) and depth > 0 and depth % _MAX_DEPTH == 0:
            split_pos = token.start() if is_opening else token.end()
            stack[-1].append(text[offset:split_pos])
            offset = split_pos
            if is_opening:
                stack[-1].append("[]")
                stack.append([])
            else:
                fragments.append("".join(stack.pop()))
        depth -= is_closing
    if depth:
        raise ValueError("unbalanced brackets")
    return [*fragments, "".join(stack[0]) + text[offset:]]


def _load(text: str) -> object:
    return json.loads(
        text,
        parse_int=lambda digits: (int if len(digits) <= _MAX_INTEGER_CHARS else float)(
            digits
        ),
    )


def _dump(value: object) -> str:
    if isinstance(value, dict):
        return f"{{{','.join(f'{json.dumps(key[:_MAX_KEY_CHARS])}:{_dump(item)}' for key, item in value.items())}}}"
    if isinstance(value, list):
        return f"[{','.join(map(_dump, value))}]"
    if isinstance(value, float) and not math.isfinite(value):
        return {math.inf: "1e999", -math.inf: "-1e999"}.get(value, "null")
    return json.dumps(value)
