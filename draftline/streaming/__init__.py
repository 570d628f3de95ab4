"""Structured Streaming jobs that keep the store and the standings current as documents land."""
