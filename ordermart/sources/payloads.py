"""Decode logged tool results with a non-standard structure into records. Runs on executors.

A record maps each field to an encoded *cell*: null for JSON null, a double quote followed by the
text for a string, and the raw JSON text for any other value. NaN and Infinity are invalid JSON.
"""

import ast
import json
import re
import warnings

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]')


class _JsonArray(list):
    written: slice


class _JsonObject(dict):
    written: slice


def _parse_json(text: str):
    """Parse JSON text, returning None if it is invalid. Numbers are kept as their source bytes.

    Each array and object is parsed separately, innermost first, so nesting depth is unlimited.
    """

    def parse_level(fragments: list[str], children: list):
        def pop_child(_: str):
            return children.pop()

        children.reverse()
        number_hooks = {"parse_int": str.encode, "parse_float": str.encode}
        return json.loads(
            "NaN".join(fragments), parse_constant=pop_child, **number_hooks
        )

    stack, offset = [(0, [], [])], 0
    try:
        for token in _STRING_OR_BRACKET.finditer(text):
            if token[0] in "[{":
                stack[-1][1].append(text[offset : token.start()])
                stack.append((offset := token.start(), [], []))
            elif token[0] in "]}":
                start, fragments, children = stack.pop()
                value = parse_level([*fragments, text[offset : token.end()]], children)
                stack[-1][2].append(
                    value := (_JsonArray if token[0] == "]" else _JsonObject)(value)
                )
                value.written = slice(start, offset := token.end())
        ((_, fragments, children),) = stack
        return parse_level([*fragments, text[offset:]], children)
    except (ValueError, IndexError):
        return None


def _parse_python_literal(text: str):
    try:
        with warnings.catch_warnings(action="ignore"):
            return ast.literal_eval(text.strip())
    except (ValueError, TypeError, SyntaxError, RecursionError):
        return None
    except MemoryError as error:
        # A MemoryError with a message means the parser rejected the input, not that memory ran out.
        if not error.args:
            raise
        return None


def _unwrap_result(logged: str) -> tuple:
    """Return a result's JSON text and parsed value, unwrapping the first content block if any."""
    value = _parse_json(logged)
    match _parse_python_literal(logged) if value is None else value:
        case [{"text": str(text)} as block, *_]:
            inner_value = _parse_json(text)
            # An ordinary record can also have a field named `text`.
            if block.get("type") == "text" or isinstance(inner_value, (list, dict)):
                return text, inner_value
    return logged, value


def _encode_cell(value, text: str) -> bytes | None:
    if isinstance(value, (list, dict)):
        return text[value.written].encode(errors="replace")
    if isinstance(value, bool):
        return json.dumps(value).encode()
    return b'"' + value.encode(errors="replace") if isinstance(value, str) else value


def decode_result(logged: str | None) -> tuple[list[dict], bool]:
    """Return a logged result's records and error flag, or `([], False)` for malformed input."""
    if not logged:
        return [], False
    text, value = _unwrap_result(logged)
    records = value.get("data") if isinstance(value, dict) else value
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        records = []
    encoded = [
        {k.encode(errors="replace"): _encode_cell(v, text) for k, v in r.items()}
        for r in records
    ]
    return encoded, isinstance(value, dict) and "error" in value
