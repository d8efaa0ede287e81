"""Structured Streaming sources, transformations and exactly-once sinks."""
