"""Word counts over text files and message streams, with keyed storage and offset management."""

__version__ = "0.1.0"
