"""Audits, trends, summaries and models over customers and orders."""
