"""Structured Streaming jobs. Each takes input streams, sinks and a checkpoint, and returns the running query."""
