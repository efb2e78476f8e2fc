"""Structured Streaming jobs: the metrics stream and its sinks."""
