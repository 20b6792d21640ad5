"""Structured Streaming jobs: event renderers and the mark history feed."""
