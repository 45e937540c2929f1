"""Structured Streaming jobs that keep tables correct despite duplicates, late data and restarts."""
