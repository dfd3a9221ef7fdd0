"""String matching, truncation and quoting helpers. Lengths are measured in code points."""

import json
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def sql_literal(value: str) -> str:
    """Quote `value` as a Spark SQL string literal, also preventing `${variable}` substitution."""
    return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", value) + "'"


def any_word_pattern(words: Iterable[str]) -> str:
    """Build a case-insensitive regex that matches any of the words."""
    words = list(words)
    # Unicode case folding would let a dotless or dotted Turkish i match an ASCII i.
    needs_unicode_case = any(
        not c.isascii() and c.lower() != c.upper() for c in "".join(words)
    )
    return f"(?i{'u' if needs_unicode_case else ''}:{'|'.join(map(re.escape, words))})"


def whole_word_pattern(word: str) -> str:
    """Build a case-insensitive regex for `word` with no adjacent letter, digit or underscore."""
    # Put the lookbehind after the match to avoid testing the Unicode class at every position.
    return f"{any_word_pattern([word])}(?<!{_WORD_CHARACTER}{any_word_pattern([word])})(?!{_WORD_CHARACTER})"


def contains_any(text: str, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword, ignoring case. Null input returns false."""
    return F.expr(
        f"coalesce({text} RLIKE {sql_literal(any_word_pattern(keywords))}, false)"
    )


def detect_language_by_script(text: str) -> Column:
    """Detect the language by script, in priority order: kana ('ja'), Han ('zh'), Latin ('en')."""
    return F.expr(rf"""
        CASE WHEN {text} RLIKE r'[\p{{IsHiragana}}\p{{IsKatakana}}]' THEN 'ja'
             WHEN {text} RLIKE r'\p{{IsHan}}' THEN 'zh'
             WHEN {text} RLIKE r'\p{{IsLatin}}' THEN 'en' END""")


def truncate_text(text: str, max_length: int, suffix: str = "") -> Column:
    """Truncate the text to `max_length` characters, appending `suffix` only if it was truncated."""
    truncated = f"concat(left({text}, {max_length}), {sql_literal(suffix)})"
    return F.expr(f"IF(length({text}) > {max_length}, {truncated}, {text})")


def strip_markup(text: str) -> Column:
    """Remove Markdown asterisks and backticks."""
    return F.expr(f"replace(replace({text}, '*'), '`')")


def lower_ascii(text: str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(F.expr(text), ascii_uppercase, ascii_lowercase)


def lower_case(text: str) -> Column:
    return _change_case(text, "lower", ascii_uppercase, ascii_lowercase)


def upper_case(text: str) -> Column:
    return _change_case(text, "upper", ascii_lowercase, ascii_uppercase)


def _change_case(text: str, builtin: str, from_chars: str, to_chars: str) -> Column:
    # The built-ins take seconds to load Unicode case tables in each JVM, so bypass them for ASCII.
    return F.expr(f"""
        CASE WHEN octet_length({text}) > length({text}) THEN {builtin}({text})
             WHEN {text} RLIKE '[{from_chars}]' THEN translate({text}, '{from_chars}', '{to_chars}')
             ELSE {text} END""")


def csv_field(text: str) -> str:
    """Return SQL that formats text as a CSV field, quoting only if needed. Null becomes empty."""
    quoted = f"""concat('"', replace({text}, '"', '""'), '"')"""
    return rf"""IF({text} RLIKE '[,"\r\n]', {quoted}, nvl({text}, ''))"""


def json_string(text: str) -> str:
    """Return SQL that serializes text as a JSON string, or `null` for null input.

    Unlike `to_json`, this produces lowercase escape sequences.
    """
    escapes = ", ".join(sql_literal(json.dumps(chr(code))[1:-1]) for code in range(32))
    escaped = rf"""replace(replace({text}, '\\', '\\\\'), '"', '\\"')"""
    fully_escaped = f"""aggregate(sequence(0, 31), {escaped},
        (escaped, code) -> replace(escaped, chr(code), array({escapes})[code]))"""
    has_control_chars = rf"NOT {text} RLIKE r'\A[^\x00-\x1f]*+\z'"
    return f"""nvl(concat('"', IF({has_control_chars}, {fully_escaped}, {escaped}), '"'), 'null')"""
