"""Parse logged tool results in standard formats without Python UDFs.

The supported formats are an array of flat records, a flat object whose last field is `data` and
holds such an array, and a flat object whose first field is `error`. Each may be wrapped in a single
text block. Records use the cell format of `sources.payloads`, which decodes all other results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORDS_SCHEMA = "array<map<string, string>>"

_WRAPPER = r"\A\[\{'type': 'text', 'text': '((?:[^'\\\r\n]++|\\['\\])*+)', 'id': '[\w-]*+'\}\]\z"
_OPEN_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt])*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
# Exclude fields named `text` or `data`, which may indicate a wrapper object.
_MEMBER = rf'(?!"text"|"data"){_OPEN_STRING}": (?:{_OPEN_STRING}"|{_NUMBER}|null)'
_RECORD = rf"\{{{_MEMBER}(?:, {_MEMBER})*+\}}"
_ARRAY = rf"\[(?:{_RECORD}(?:, {_RECORD})*+)?+\]"
_DATA_ENVELOPE = rf'\A\{{(?:(?!"error"){_MEMBER}, )*+"data": ({_ARRAY})\}}\z'
_NEXT_VALUE = (
    rf'\G((?:[^":]++|{_OPEN_STRING}"|: null)*+: )(?:({_OPEN_STRING})"|([^,}}]++))'
)


def unwrap_result(raw_result: str) -> Column:
    """Extract the JSON from a standard text block wrapper, falling back to the raw result."""
    payload = F.regexp_replace(
        F.regexp_extract(raw_result, _WRAPPER, 1), r"\\(.)", "$1"
    )
    return F.coalesce(F.nullif(payload, F.lit("")), F.col(raw_result))


def is_standard_error(text: str) -> Column:
    return F.col(text).startswith('{"error": ') & F.col(text).rlike(rf"\A{_RECORD}\z")


def parse_standard_records(text: str) -> Column:
    """Parse records from unwrapped JSON; null for non-standard formats or duplicate keys."""
    data_array = F.regexp_extract(text, _DATA_ENVELOPE, 1)
    json_array = F.when(F.col(text).rlike(rf"\A{_ARRAY}\z"), F.col(text)).otherwise(
        data_array
    )
    # `from_json` would reformat numbers and not distinguish 5 from "5". Quote each value's raw
    # text instead, with its first character escaped: "\5" and "\"5".
    quoted = F.regexp_replace(json_array, _NEXT_VALUE, r'$1"\\$2$3"')
    records = F.from_json(
        quoted, RECORDS_SCHEMA, {"allowBackslashEscapingAnyCharacter": "true"}
    )

    def has_distinct_fields(record: Column) -> Column:
        return F.size(F.array_distinct(F.map_keys(record))) == F.size(record)

    return F.get(
        F.filter(F.array(records), lambda arr: F.forall(arr, has_distinct_fields)), 0
    )
