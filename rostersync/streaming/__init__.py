"""Structured Streaming jobs: the feed applied to the mirror, and per-batch arrival counts."""
