"""SQL expressions for parsing decoded tool result cells in the `sources.payloads` format."""


def is_number(cell: str) -> str:
    # Only a number starts with a minus sign or a digit, and these sort from '-' to just below ':'.
    return f"({cell} >= '-' AND {cell} < ':' AND {cell} != '-Infinity')"


def as_text(cell: str) -> str:
    """Return SQL for the cell's string value, or its raw text if it is not a string."""
    return f"""IF(startswith({cell}, '"'), substr({cell}, 2), {cell})"""


def as_string(cell: str) -> str:
    """Return SQL for the cell's string value, or null if it is not a string."""
    return f"""IF(startswith({cell}, '"'), substr({cell}, 2), NULL)"""


def as_double(cell: str) -> str:
    """Return SQL that casts a numeric cell to double. Other values become null."""
    return f"IF({is_number(cell)}, double({cell}), NULL)"


def as_bigint(cell: str) -> str:
    """Return SQL that casts an integer-valued cell to bigint. Other values become null."""
    bigint_sql = f"try_cast(try_cast({cell} AS DECIMAL(19, 0)) AS BIGINT)"
    return f"IF({as_double(cell)} % 1 = 0, {bigint_sql}, NULL)"
