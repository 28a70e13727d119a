"""Structured Streaming and incremental jobs over the survey sections and the usage log."""
