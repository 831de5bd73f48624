"""Validate retail invoice lines, load them into a star schema and report on them, all on Spark."""

__version__ = "0.1.0"
