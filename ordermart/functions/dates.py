"""Date parsing and calendar month helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.text import sql_literal

# Order date formats used by the source systems.
ORDER_DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "yyyyMMdd")

MONTH_LABEL = r"(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])"


def parse_date_multi(text: str, formats: Sequence[str] = ORDER_DATE_FORMATS) -> Column:
    """Parse `text` using the first matching format, returning null if it is not a valid date.

    Each format must contain `yyyy`, `MM` and `dd` exactly once. The input must be zero-padded and
    match in full. Checking the layout and then casting is about twice as fast as trying each
    formatter in turn, since each one throws on a mismatch.
    """
    when_clauses = []
    for fmt in formats:
        parts = [
            f"substr({text}, {fmt.index(p) + 1}, {len(p)})"
            for p in ("yyyy", "MM", "dd")
        ]
        separators = [
            (pos, char) for pos, char in enumerate(fmt, 1) if char not in "yMd"
        ]
        # The cast checks the digits, but would accept year 0 and a one-digit day with a suffix.
        conditions = [
            f"length({text}) = {len(fmt)}",
            *(
                f"substr({text}, {pos}, 1) = {sql_literal(char)}"
                for pos, char in separators
            ),
            f"contains('0123456789', substr({text}, {fmt.index('dd') + 2}, 1))",
            f"{parts[0]} != '0000'",
        ]
        iso_date = text if fmt == "yyyy-MM-dd" else " || '-' || ".join(parts)
        when_clauses.append(f"WHEN {' AND '.join(conditions)} THEN {iso_date}")
    return F.expr(f"try_cast(CASE {' '.join(when_clauses)} END AS DATE)")


def month_start(date_expr: str) -> Column:
    """Return midnight UTC on the first day of the date's month, without a time zone lookup."""
    return F.expr(f"timestamp_seconds(unix_date(trunc({date_expr}, 'MM')) * 86400L)")


def month_label(date_expr: str) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return F.expr(f"date_format({date_expr}, 'yyyy-MM')")


def month_number(date_expr: str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.expr(f"year({date_expr}) * 12 + month({date_expr}) - 1")


def month_number_label(month_index: str) -> Column:
    """Format a `month_number` index as yyyy-MM."""
    return F.expr(
        f"left(string(make_date(int(({month_index}) div 12), ({month_index}) % 12 + 1, 1)), 7)"
    )


def quarter_months(year: int, quarter: int) -> list[str]:
    """Return the yyyy-MM labels for the three months in a quarter."""
    if quarter not in (1, 2, 3, 4):
        raise ValueError(f"A quarter is 1 to 4, not {quarter}")
    return year_months(year)[3 * quarter - 3 : 3 * quarter]


def year_months(year: int) -> list[str]:
    """Return the yyyy-MM labels for the twelve months in a year."""
    return [f"{year:04d}-{month:02d}" for month in range(1, 13)]
