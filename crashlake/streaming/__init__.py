"""Structured Streaming jobs: scoring, service monitors and traffic feeds."""
