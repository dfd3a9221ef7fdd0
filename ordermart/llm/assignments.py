"""Detect literals assigned to sensitive names in source code and configuration.

A small lexer parses the assignment syntax common to most languages and formats. Names are bound to
their values in source order, so a literal is also detected when it reaches a sensitive name through
other variables, concatenation or a `${...}` template. Names and literals may be of any length.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

# Confidence that a name with one of these suffixes holds a secret.
SENSITIVE_SUFFIXES = {
    1.0: "password passwd passphrase secret token credential credentials "
    "apikey accesskey secretkey privatekey signingkey encryptionkey licensekey",
    0.8: "pass pwd pw auth authorization bearer salt",
    0.55: "key",
}
_SENSITIVITY_BY_SUFFIX = {
    word: score for score, words in SENSITIVE_SUFFIXES.items() for word in words.split()
}
# Suffixes that do not affect a name's sensitivity.
NEUTRAL_SUFFIXES = frozenset(
    "value string str text hex base b prod dev test old new".split()
)
MIN_SECRET_LENGTH = 6
# A prefix of this length is enough to distinguish a secret from a word or placeholder.
MAX_SCORED_LENGTH = 256

_OPERATOR = re.compile(
    r"(?<![=!<>:])(?::=|=>|=(?!=)|:(?![:/]))|(?<=\w)>(?=[^<>\n]++</)"
)
_TYPE = r"(?:[ \t]*:[ \t]*&?(?:str|[Ss]tring|bytes|Final|Optional)[\w\[\]]*|[ \t]+string|\[\d*\])"
_TARGET = re.compile(
    rf"""(?<![\w.-])-*+([^\W\d][\w.-]*+)(?:["']\]?|{_TYPE})?[ \t]*+\Z"""
)
_ANNOTATION = re.compile(rf"{_TYPE}[ \t]*=")
# Operand patterns, each capturing its contents in one group. The unquoted pattern must be last.
_OPERAND_FORMS = (
    r'"""(.*?)"""',
    r"'''(.*?)'''",
    r'"((?:[^"\\\n]|\\.)*+)"',
    r"'((?:[^'\\\n]|\\.)*+)'",
    r"`([^`\n]*)`",
    r"""(\$\{[\w.-]+\}|[^\s"'`,;()\[\]{}<>&]++)""",
)
_UNQUOTED_GROUP = len(_OPERAND_FORMS)
_OPERAND = re.compile(
    rf"""[ \t]*+(?:\(\s*+)?(?:[bfru@]{{1,2}}(?=["'`]))?(?:{"|".join(_OPERAND_FORMS)})""",
    re.DOTALL,
)
# A YAML block scalar, commonly used for private keys.
_BLOCK_SCALAR = re.compile(
    r": ++[|>][-+]? *+\r?\n( ++)(\S[^\r\n]*+(?:\r?\n\1[^\r\n]*+)*+)"
)
_CONCAT_OPERATOR = re.compile(r"""[ \t]*(?:\+|\.\.?|\|\|)\s*|[ \t]+(?=["'])""")
_TEMPLATE = re.compile(r"\$?\{\{? ?([\w.-]+) ?\}\}?|\$(\w+)")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_IDENTIFIER = re.compile(r"[A-Za-z_]+(?:\.[A-Za-z_]+)*[.!?]*")
_SETTING = re.compile(r"[ \t-]*+[\w.-]++: ++")
_PLACEHOLDER = re.compile(
    r"(.)\1*|[<\[{].*[>\]}]|\$\{.*\}|\$[A-Za-z_]+|%.*[%s]|(?:https?:/|~|\.{1,2})?/[\w./-]+|"
    r"(?:your|example|dummy|placeholder|redacted|change_?me|undefined|required)[a-z_ -]*",
    re.IGNORECASE,
)
_CHARACTER_CLASSES = [
    re.compile(pattern) for pattern in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]")
]


@dataclass(eq=False)
class Value:
    """A resolved expression: its text prefix, its own literal spans and its source values."""

    text: str = ""
    spans: list[tuple[int, int]] = field(default_factory=list)
    sources: list["Value"] = field(default_factory=list)


def find_sensitive_literals(text: str, threshold: float) -> set[tuple[int, int]]:
    """Return the spans of literals whose combined name and value score is at least `threshold`."""
    pending = [
        value
        for name, value in parse_assignments(text)
        if (weight := score_name_sensitivity(name))
        and weight * score_secret_likelihood(value.text) >= threshold
    ]
    visited = set(pending)
    while pending:
        sources = set(pending.pop().sources) - visited
        visited |= sources
        pending += sources
    return {span for value in visited for span in value.spans}


def parse_assignments(text: str) -> Iterator[tuple[str, Value]]:
    """Yield (name, value) per assignment, resolving references to their values at that point."""
    bindings: dict[str, Value] = {}
    prev_operator_end = unquoted_end = block_end = 0
    for operator in (
        _OPERATOR.finditer(text) if any(char in text for char in "=:>") else ()
    ):
        start, end = operator.span()
        if start < unquoted_end or _ANNOTATION.match(text, start):
            continue
        # Search for the name only on this line and after the previous operator to avoid rescanning.
        search_start = max(
            prev_operator_end, text.rfind("\n", prev_operator_end, start)
        )
        prev_operator_end = end
        if target := _TARGET.search(text, search_start, start):
            if operator[0] == ">":
                value = _interpolate_template(text, end, text.index("<", end), bindings)
            elif start >= block_end and (block := _BLOCK_SCALAR.match(text, start)):
                value = _make_literal(text, *block.span(2))
                block_end = block.end()
            else:
                value, unquoted_end = _parse_expression(text, end, bindings)
            bindings[target[1]] = bindings[target[1].rpartition(".")[2]] = value
            yield target[1], value


def score_name_sensitivity(name: str) -> float:
    """Score a name from 0 to 1 by suffix: `db_password` is sensitive, `password_file` is not."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    while words and words[-1] in NEUTRAL_SUFFIXES:
        words.pop()
    return max(
        _SENSITIVITY_BY_SUFFIX.get("".join(words[-count:]), 0.0) for count in (1, 2)
    )


def score_secret_likelihood(value: str) -> float:
    """Score how likely a value is to be a secret, from 0 to 1.

    Long values with mixed character classes score high; placeholders and phrases score low.
    """
    if len(value) < MIN_SECRET_LENGTH or _PLACEHOLDER.fullmatch(value):
        return 0.0
    num_classes = sum(bool(pattern.search(value)) for pattern in _CHARACTER_CLASSES)
    return min(1.0, 0.45 + 0.1 * num_classes + min(len(value), 32) / 128) - 0.1 * min(
        value.count(" "), 5
    )


def _parse_expression(text: str, pos: int, bindings: dict) -> tuple[Value, int]:
    """Parse the expression at `pos`. Return its value and the end of its last unquoted operand."""
    parts, unquoted_end = [], 0
    while operand := _OPERAND.match(text, pos):
        start, end = operand.span(operand.lastindex)
        if token := operand[_UNQUOTED_GROUP]:
            unquoted_end = end
        if token and (
            resolved := bindings.get(token) or bindings.get(token.rpartition(".")[2])
        ):
            parts.append(resolved)
        elif not token or _is_unquoted_literal(text, start, end):
            parts.append(_interpolate_template(text, start, end, bindings))
        if not (concat_match := _CONCAT_OPERATOR.match(text, operand.end())):
            break
        pos = concat_match.end()
    return _concat_values(parts), unquoted_end


def _is_unquoted_literal(text: str, start: int, end: int) -> bool:
    """Check whether an unquoted token is a literal.

    Calls and subscripts are not. A plain word is treated as prose or an unresolved name unless it
    appears as a config value.
    """
    next_char = text[end : end + 1]
    if next_char in ("(", "["):
        return False
    if not _IDENTIFIER.fullmatch(text, start, end):
        return True
    if text[start - 1] == "=":
        return not next_char.strip()
    ends_line = next_char in "\r\n"
    return ends_line and bool(
        _SETTING.fullmatch(text, text.rfind("\n", 0, start) + 1, start)
    )


def _interpolate_template(text: str, start: int, end: int, bindings: dict) -> Value:
    """Resolve a literal, substituting the values of any bound variables it references."""
    parts = []
    for match in _TEMPLATE.finditer(text, start, end):
        if (name := match[match.lastindex]) in bindings:
            parts += [_make_literal(text, start, match.start()), bindings[name]]
            start = match.end()
    return _concat_values([*parts, _make_literal(text, start, end)])


def _make_literal(text: str, start: int, end: int) -> Value:
    return Value(text[start:end], [(start, end)] if start < end else [])


def _concat_values(parts: list[Value]) -> Value:
    return Value(
        "".join(part.text for part in parts)[:MAX_SCORED_LENGTH], sources=parts
    )
