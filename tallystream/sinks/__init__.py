"""Parquet output tables that support upserts and tolerate failed or retried writes."""
