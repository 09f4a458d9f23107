"""Reusable DataFrame operators shared by jobs, reports and models."""
