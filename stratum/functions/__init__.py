"""Scalar column functions: strict parsers, trimming and JSON access."""
