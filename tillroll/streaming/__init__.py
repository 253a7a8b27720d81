"""Structured Streaming jobs that keep the running reports up to date."""
