"""Structured Streaming versions of the log, sales and order jobs."""
