"""Structured Streaming: event-time operators, exactly-once sinks, and replay of stored tables."""
