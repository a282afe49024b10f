"""Structured Streaming jobs: continuously maintained daily counters and first views."""
