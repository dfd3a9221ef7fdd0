"""Query interfaces for the published tables: typed queries, metrics, SQL and free text."""
