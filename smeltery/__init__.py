"""Load delimited feeds into bronze, silver and gold tables with Apache Spark."""

__version__ = "0.1.0"
