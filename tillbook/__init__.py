"""Retail invoice-line cleaning, reporting and data-quality checks on PySpark."""

__version__ = "0.1.0"
