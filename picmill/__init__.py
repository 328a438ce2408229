"""Turns large image collections into typed, searchable feature tables with Apache Spark."""

__version__ = "0.1.0"
