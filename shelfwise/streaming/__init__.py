"""Structured Streaming jobs that maintain tables with exactly-once semantics across restarts."""
