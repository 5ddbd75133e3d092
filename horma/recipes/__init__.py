"""Example queries on the retail tables, one for each SQL construct used in hand-written reports.

Spark supports these constructs natively, so the recipes are templates to copy, not wrappers. Each
shows how to preserve MySQL semantics on dirty data, under Spark's ANSI mode and at scale.
"""
