"""Structured Streaming jobs for extraction and monitoring."""
