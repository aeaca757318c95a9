"""Structured Streaming jobs: request decisions, experiment counts and session features."""
