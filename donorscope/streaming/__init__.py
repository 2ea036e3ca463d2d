"""Structured Streaming jobs over the delivery and request streams."""
