"""Structured Streaming queries over message logs: curation relay, loader and running state."""
