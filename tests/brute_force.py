"""Plain Python readings of the assistant's logs, message by message, to compare the jobs with."""

import ast
import json
import re
from collections import defaultdict
from typing import NamedTuple

from ordermart.schemas import ANSWER_REVIEWS, TOOL_CALLS
from tests.support import read_input_records

_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{},:]')


class Value(NamedTuple):
    parsed: object
    written: str

    @property
    def text(self) -> str | None:
        return (
            self.parsed
            if self.parsed is None or isinstance(self.parsed, str)
            else self.written
        )

    @property
    def number(self) -> float | None:
        return float(self.parsed) if type(self.parsed) in (int, float) else None


MISSING_VALUE = Value(None, "null")


def parse_strict_json(text):
    """The parsed text, or `...` if it is not strict JSON."""
    try:
        return json.loads(text, parse_constant=int)
    except (ValueError, TypeError):
        return ...


def _pieces(container: str) -> list[str]:
    """The elements of a JSON array as written; for an object, its keys and values in turn."""
    pieces, depth, start = [], 0, 1
    for token in _TOKEN.finditer(container):
        depth += (token[0] in "[{") - (token[0] in "]}")
        if (token[0] in ",:" and depth == 1) or depth == 0:
            pieces.append(container[start : token.start()].strip())
            start = token.end()
    return [piece for piece in pieces if piece]


def _parse_object_members(text: str) -> dict[str, Value]:
    pieces = _pieces(text)
    return {
        json.loads(k): Value(json.loads(v), v)
        for k, v in zip(pieces[::2], pieces[1::2])
    }


def extract_payload(result_text: str | None) -> str:
    """A result's JSON, or `null` if it has none."""
    text = result_text or ""
    if re.match(r"""\[\{['"]type['"]: ['"]text""", text):
        try:
            text = (json.loads if text[2] == '"' else ast.literal_eval)(text)[0]["text"]
        except (ValueError, SyntaxError):
            return "null"
    return "null" if parse_strict_json(text) is ... else text.strip()


def parse_result_records(result_text: str | None) -> list[dict[str, Value]]:
    text = extract_payload(result_text)
    if text.startswith("{"):
        text = _parse_object_members(text).get("data", MISSING_VALUE).written
    elements = _pieces(text) if text.startswith("[") else []
    return (
        [_parse_object_members(e) for e in elements]
        if all(e[0] == "{" for e in elements)
        else []
    )


def read_calls_by_message(data_dir: str) -> dict[int, list[dict]]:
    """Each message's distinct calls in order, with their records."""
    calls = {
        (c["message_id"], c["call_no"]): c
        for c in read_input_records(data_dir, TOOL_CALLS)
    }
    by_message = defaultdict(list)
    for (message_id, _), call in sorted(calls.items()):
        by_message[message_id].append(
            call | {"records": parse_result_records(call["result_text"])}
        )
    return by_message


def read_result_tables(data_dir: str):
    """Each message's id, columns and records."""
    for message_id, calls in read_calls_by_message(data_dir).items():
        records = [record for call in calls for record in call["records"]]
        yield message_id, list(
            dict.fromkeys(name for r in records for name in r)
        ), records


def read_attempts(data_dir: str) -> list[dict]:
    """Each distinct attempt with its verdict resolved, in order."""

    def as_text(value):
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"))

    logged = read_input_records(data_dir, ANSWER_REVIEWS)
    reviews = {(review["message_id"], review["iteration"]): review for review in logged}
    for review in reviews.values():
        response = review["response"] or ""
        found = parse_strict_json(
            response[max(response.find("{"), 0) : response.rfind("}") + 1]
        )
        review["parsed"] = isinstance(found, dict)
        found = found if review["parsed"] else {}
        review["verdict"] = as_text(found.get("verdict", "PASS"))
        complete = review["is_complete"] = (
            review["verdict"] == "PASS" or review["iteration"] >= 3
        )
        review["final_answer"] = review["answer"] if complete else ""
        review["feedback"] = "" if complete else as_text(found.get("feedback", ""))
    return [review for _, review in sorted(reviews.items())]


def read_closing_attempts(data_dir: str) -> dict[int, dict]:
    return {
        a["message_id"]: a
        for a in reversed(read_attempts(data_dir))
        if a["is_complete"]
    }
