"""Workforce data preparation on Spark: turns raw HR exports into clean tables and reports."""

__version__ = "0.1.0"
