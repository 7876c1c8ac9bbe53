"""Structured Streaming jobs: request scoring, monitoring and response sinks."""
