"""Batch jobs that publish tables and return a report of their output."""
