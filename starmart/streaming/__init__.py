"""Structured Streaming feeds that update warehouse tables with exactly-once semantics across restarts."""
