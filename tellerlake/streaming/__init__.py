"""Structured Streaming jobs. Each processes the available data, updates its tables and stops."""
