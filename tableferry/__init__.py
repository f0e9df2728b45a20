"""Migrate dirty legacy tables to typed reporting tables on Spark and validate the results."""

__version__ = "0.1.0"
