"""Structured Streaming jobs: landing raw events, keeping silver and gold current, running counts."""
