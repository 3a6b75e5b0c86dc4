"""Structured Streaming jobs: the request stream source, scoring and its sinks."""
