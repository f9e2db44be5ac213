"""Structured Streaming jobs over the purchase, offer and event streams."""
