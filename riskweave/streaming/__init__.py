"""Structured Streaming jobs that keep history features and scores current as rows arrive."""
