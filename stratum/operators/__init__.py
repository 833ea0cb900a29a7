"""Reusable DataFrame operators: deduplication, checks, sessions, graphs, ranking."""
