"""Structured Streaming jobs that keep feed tables and dashboard answers up to date."""
