"""Readers for raw change topics, daily snapshots and cleaned CSV messages."""
