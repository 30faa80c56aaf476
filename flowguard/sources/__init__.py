"""Data sources and sinks: record files, message topics and result tables."""
