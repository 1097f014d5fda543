"""Structured Streaming jobs: continuous block extraction and closed-hour rollups."""
