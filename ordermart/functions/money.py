"""Exact arithmetic for monetary amounts stored as doubles.

Each amount is interpreted as its printed decimal value, so results are stable to the cent
regardless of row order or partitioning. Casting every amount to a decimal would more than double
the cost of an aggregation. Amounts with up to four decimal places are therefore summed as integer
*ticks* (fixed-point units of 0.0001), split into high and low parts. Only the rare amounts with a
greater scale or magnitude are summed as decimals. The partial sums are combined in a wide decimal
and converted to a double once, regardless of the size of the total.

Floating point is used only for the residual of each amount that these decimals cannot represent:
digits beyond the 18th decimal place, or the entire amount at 1e24 and above.

Store sums that will be re-aggregated as a `subtotal`, not as a double.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUBTOTAL_FIELDS = {
    "high": "bigint",
    "low": "bigint",
    "large": "decimal(38, 4)",
    "finer": "decimal(38, 18)",
    "rest": "double",
}
SUBTOTAL_SCHEMA = f"struct<{', '.join(f'{field}: {dtype}' for field, dtype in _SUBTOTAL_FIELDS.items())}>"


class _MoneySql(NamedTuple):
    """SQL expressions for the components of a monetary value.

    The value always equals `coarse + finer + rest`. When `in_ticks` is true, `ticks` also
    represents it exactly.
    """

    in_ticks: str
    ticks: str
    coarse: str
    finer: str
    rest: str

    @property
    def precise(self) -> str:
        """SQL for the full-scale decimal value, which is null at 1e19 and above."""
        return " + ".join(
            f"try_cast(nvl({part}, 0) AS DECIMAL(37, 18))" for part in self[2:4]
        )

    @property
    def wide(self) -> str:
        """SQL for the decimal value floored to scale 4, enough for cents or a double above 1e19."""
        return f"(CAST(nvl({self.coarse}, 0) AS DECIMAL(37, 4)) + floor(nvl({self.finer}, 0), 4))"


def _from_amount(amount: str) -> _MoneySql:
    large = f"IF(abs({amount}) < 1e13, NULL, try_cast({amount} AS DECIMAL(28, 4)))"
    high_scale = f"try_cast({amount} AS DECIMAL(31, 18))"
    return _MoneySql(
        in_ticks=f"(abs({amount}) < 1e11 AND rint(({amount}) * 1e4) / 1e4 = ({amount}))",
        ticks=f"CAST(rint(({amount}) * 1e4) AS BIGINT)",
        coarse=large,
        finer=high_scale,
        rest=f"(({amount}) - coalesce(double({high_scale}), double({large}), 0))",
    )


def _partial_sums_sql(amount: str) -> tuple[str, ...]:
    money = _from_amount(amount)
    return (
        f"sum(shiftright(IF({money.in_ticks}, {money.ticks}, 0), 16))",
        f"sum(IF({money.in_ticks}, {money.ticks}, 0) & 65535)",
        f"sum({money.coarse})",
        f"sum(IF({money.in_ticks}, NULL, {money.finer}))",
        f"sum(IF({money.in_ticks}, 0, {money.rest}))",
    )


def _from_sums(
    high: str, low: str, large: str, high_scale: str, residual: str
) -> _MoneySql:
    ticks_in_range = f"abs({high}) < 1e11 AND {low} < 1e15"
    return _MoneySql(
        in_ticks=f"({large} IS NULL AND {high_scale} IS NULL AND {residual} = 0 AND {ticks_in_range})",
        ticks=f"({high} * 65536 + {low})",
        coarse=f"({high} * 6.5536 + {low} * 0.0001 + CAST(nvl({large}, 0) AS DECIMAL(37, 4)))",
        finer=high_scale,
        rest=residual,
    )


def _pack_subtotal(*sums: str) -> Column:
    return F.expr(
        f"struct({', '.join(f'{sql} AS {field}' for sql, field in zip(sums, _SUBTOTAL_FIELDS))})"
    )


def _unpack_subtotal(subtotal: str) -> _MoneySql:
    return _from_sums(*(f"{subtotal}.{field}" for field in _SUBTOTAL_FIELDS))


def _to_double(money: _MoneySql) -> Column:
    return F.expr(f"""IF({money.in_ticks}, {money.ticks} / 1e4,
        coalesce(double({money.precise}), double({money.wide})) + {money.rest})""")


def _rounded_quotient(money: _MoneySql, count: str) -> Column:
    # Subtract the remainder first so that the division is exact.
    numerator = f"({money.wide} + 0.005 * {count})"
    return F.expr(f"""
        CASE WHEN {count} = 0 THEN NULL
             WHEN {money.in_ticks} AND {money.ticks} >= 0
                 THEN (({money.ticks} + 50 * {count}) div (100 * {count})) / 100
             ELSE double(({numerator} - pmod({numerator}, 0.01 * {count})) / {count})
                  + round({money.rest} / {count}, 2) END""")


def exact_total(amount: str) -> Column:
    """Aggregate amounts into an exact, unrounded sum."""
    return _to_double(_from_sums(*_partial_sums_sql(amount)))


def rounded_total(amount: str) -> Column:
    """Aggregate amounts into an exact sum, rounded half-up to cents."""
    return _rounded_quotient(_from_sums(*_partial_sums_sql(amount)), "1L")


def rounded_total_sql(amount: str) -> str:
    """Return a compact version of `rounded_total` for human-readable SQL.

    It is slower, and falls back to floating point for individual amounts of 1e16 and above.
    """
    decimal_sum = f"double(round(sum(try_cast({amount} AS DECIMAL(34, 18))), 2))"
    return f"nvl({decimal_sum}, 0) + sum(IF(abs({amount}) < 1e16, 0, {amount}))"


def total_per(amount: str, count: str) -> Column:
    """Divide the exact sum by the aggregate `count` and round to cents; null if `count` is 0."""
    return _rounded_quotient(_from_sums(*_partial_sums_sql(amount)), f"({count})")


def rounded_ratio(amount: str, count: str) -> Column:
    """Divide `amount` by `count` per row and round half-up to cents; null if `count` is 0."""
    return _rounded_quotient(_from_amount(amount), f"({count})")


def subtotal(amount: str) -> Column:
    """Sum amounts into a `SUBTOTAL_SCHEMA` struct for lossless storage and re-aggregation."""
    return _pack_subtotal(*_partial_sums_sql(amount))


def merge_subtotals(subtotals: str, over: str = "") -> Column:
    """Aggregate subtotals into a single subtotal. `over` is an optional SQL `OVER (...)` clause."""
    return _pack_subtotal(
        *(f"sum({subtotals}.{field}) {over}" for field in _SUBTOTAL_FIELDS)
    )


def subtotal_value(subtotal: str) -> Column:
    """Convert a subtotal to the unrounded amount that `exact_total` would return."""
    return _to_double(_unpack_subtotal(subtotal))


def rounded_subtotal_value(subtotal: str, count: str = "1L") -> Column:
    """Divide a subtotal by `count` (default 1) and round half-up to cents; null if `count` is 0."""
    return _rounded_quotient(_unpack_subtotal(subtotal), f"({count})")


def rounded_difference(subtotal: str, amount: str) -> Column:
    """Subtract an amount from a subtotal and round half-up to cents."""
    left = _unpack_subtotal(subtotal)
    right = _from_amount(amount)
    precise_diff = f"double(round({left.precise} - ({right.precise}), 2))"
    wide_diff = f"double(round({left.wide} - {right.wide}, 2))"
    return F.expr(
        f"coalesce({precise_diff}, {wide_diff}) + round({left.rest} - {right.rest}, 2)"
    )
