"""Strict JSON object parsing, which `from_json` alone does not provide."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.text import sql_literal

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_object_entries(text: str, value_type: str = "string") -> Column:
    """Parse `text` into (key, value) entries; null unless it is exactly one strict JSON object.

    `from_json` ignores trailing content after the first value. To detect it, the text is wrapped in
    an array and followed by a sentinel that the parser reaches only if the text is well-formed.
    """
    sentinel = f"string(xxhash64({text}))"
    wrapped_json = f"""concat('[', {text}, ',{{"seal":"', {sentinel}, '"}}]')"""
    return F.expr(f"""
        transform(
            array(from_json({wrapped_json}, 'array<map<string, {value_type}>>', {_STRICT_JSON_OPTIONS})),
            parsed -> IF(
                size(parsed) = 2 AND string(get(parsed, 1)['seal']) = {sentinel},
                map_entries(get(parsed, 0)),
                NULL))[0]""")


def get_entry(entries: str, key: str) -> Column:
    """Return the last entry for `key` in the output of `parse_object_entries`.

    A missing key returns null, while a key with a null value still returns its entry.
    """
    return F.expr(
        f"try_element_at(filter({entries}, e -> e.key = {sql_literal(key)}), -1)"
    )
