"""Structured Streaming jobs that converge to the batch jobs."""
