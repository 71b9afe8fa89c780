"""Content analysis of topic messages."""
