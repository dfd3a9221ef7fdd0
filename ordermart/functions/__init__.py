"""Column expression helpers. Most accept a column name or SQL expression as a string."""
