"""Structured Streaming jobs that keep order analyses and tables current as records land."""
