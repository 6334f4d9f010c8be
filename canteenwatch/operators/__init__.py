"""Reusable DataFrame operators built from Spark's native aggregates and joins."""
