"""Structured Streaming jobs that incrementally update stored tables. Late-arriving rows are never dropped."""
