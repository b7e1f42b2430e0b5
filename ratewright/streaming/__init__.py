"""Structured Streaming jobs that process incoming claim and policy files."""
