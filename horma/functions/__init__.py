"""Shared column expressions for consistent handling of text, numbers, dates and statuses."""
