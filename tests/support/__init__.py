"""Helpers that build test inputs and compute expected results without Spark."""
