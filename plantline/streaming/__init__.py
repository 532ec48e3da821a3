"""Structured Streaming versions of the daily production table and inventory validation."""
