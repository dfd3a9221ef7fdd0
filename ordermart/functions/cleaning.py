"""Cleaning functions for customer profile fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.text import any_word_pattern, sql_literal

UNKNOWN = "Unknown"

# Canonical country names mapped to their accepted aliases.
COUNTRY_ALIASES = {
    "Taiwan": ("taiwan", "tw"),
    "Japan": ("japan", "jp"),
    "United States": ("united states", "us", "usa"),
}


def clean_email(email: str) -> Column:
    """Return the email unchanged if it contains `@`, otherwise `Unknown`."""
    return F.expr(f"IF(contains({email}, '@'), {email}, '{UNKNOWN}')")


def standardize_country(
    country: str, aliases: Mapping[str, Sequence[str]] = COUNTRY_ALIASES
) -> Column:
    """Map a country alias to its canonical name, or `Unknown`. Ignores case but does not trim."""
    when_clauses = []
    for canonical_name, spellings in aliases.items():
        pattern = rf"\A{any_word_pattern(spellings)}\z"
        when_clauses.append(
            f"WHEN {country} RLIKE {sql_literal(pattern)} THEN {sql_literal(canonical_name)}"
        )
    return F.expr(f"CASE {' '.join(when_clauses)} ELSE '{UNKNOWN}' END")
