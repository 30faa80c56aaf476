"""Batch and streaming attack detection for device connection logs on Apache Spark."""

__version__ = "0.1.0"
