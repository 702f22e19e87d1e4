"""Structured Streaming jobs that keep the raw tables current."""
