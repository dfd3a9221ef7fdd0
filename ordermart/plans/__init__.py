"""Definitions of the six published tables, and the jobs that materialize and refresh them."""
