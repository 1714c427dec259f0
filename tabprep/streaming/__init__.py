"""Structured Streaming versions of the preprocessing and profiling jobs."""
