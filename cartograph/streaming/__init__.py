"""Structured Streaming: landing the purchase feed by event day and running aggregates."""
