"""Structured Streaming jobs with exactly-once table updates and support for arbitrarily late data."""
