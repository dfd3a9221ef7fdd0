"""Readers and writers for input tables, the lakehouse, CSV deliveries and exports."""
