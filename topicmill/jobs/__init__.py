"""Batch jobs that read states and write tables."""
