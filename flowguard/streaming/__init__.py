"""Structured Streaming jobs. Each can be restarted after a stop or failure at any point."""
