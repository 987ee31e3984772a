"""Structured Streaming jobs and their shared settings and sinks."""
