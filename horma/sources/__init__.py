"""Schema definitions, readers for Parquet, SQL dumps and census files, and the output store."""
