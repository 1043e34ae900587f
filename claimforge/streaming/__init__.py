"""Structured Streaming jobs: delivery files arriving over time."""
