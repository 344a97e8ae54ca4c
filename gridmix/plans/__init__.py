"""Runnable jobs: each reads the tables under a directory and returns its result as a DataFrame."""
