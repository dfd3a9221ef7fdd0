"""Generic DataFrame operators with no order or customer business logic."""
