"""Structured Streaming jobs that keep landed flights and their summaries up to date."""
