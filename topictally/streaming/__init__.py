"""Structured Streaming jobs: topic sources, consumer groups with saved state, running totals and archives."""
