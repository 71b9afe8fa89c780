"""Readers for the input tables, raw file folders and the record stream."""
