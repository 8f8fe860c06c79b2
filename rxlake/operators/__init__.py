"""Reusable DataFrame operators: lookups, ranking, quality checks and period metrics."""
