"""Structured Streaming: exactly-once table sinks and event-time windows."""
