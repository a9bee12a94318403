"""Readers and writers for input tables, raw JSON lines, user patterns and stored results."""
