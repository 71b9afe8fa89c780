"""Queries on topic offsets and consumer progress."""
