"""Structured Streaming jobs. Each takes an input stream, its sinks and a `StreamRunner`."""
