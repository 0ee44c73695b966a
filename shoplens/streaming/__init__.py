"""Structured Streaming intake of raw orders and continuously refreshed reports."""
