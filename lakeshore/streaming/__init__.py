"""Structured Streaming: message decoding, running and windowed aggregates, sinks."""
