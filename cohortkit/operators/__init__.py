"""Reusable DataFrame operators: ordering and positions, statistics, data-quality checks and joins."""
