"""Structured Streaming jobs: archive, running counts, leaderboards, dedup, windows, paced intake."""
