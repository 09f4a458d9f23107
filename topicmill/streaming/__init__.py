"""Structured Streaming jobs that incrementally update tables as sampler states and documents arrive."""
