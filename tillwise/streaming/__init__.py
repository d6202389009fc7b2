"""Structured Streaming jobs: first-arrival fact loading and the monthly trend from arriving sale lines."""
