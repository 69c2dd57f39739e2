"""Structured Streaming jobs over drops and lap times."""
