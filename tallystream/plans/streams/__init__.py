"""Streaming jobs that run until all available `topic_records` are processed."""
