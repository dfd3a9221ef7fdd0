"""Order analytics on Spark: layered customer and order tables, and the jobs that use them."""

__version__ = "0.1.0"
