"""Queries on the key-value store of counts and its writes."""
