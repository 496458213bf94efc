"""Structured Streaming jobs that keep the stores current from landed files."""
