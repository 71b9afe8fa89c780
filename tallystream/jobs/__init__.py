"""Rerunnable batch jobs that take DataFrames and maintain tables in an output directory."""
