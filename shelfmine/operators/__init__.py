"""Reusable DataFrame transformations. Word lists, patterns and thresholds are always passed as arguments."""
