"""Structured Streaming jobs that keep tables current and resume with exactly-once semantics."""
