"""Domain-agnostic distributed operators that take and return DataFrames."""
