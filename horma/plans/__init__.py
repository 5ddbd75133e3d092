"""Reports and analyses. Each reads the retail tables, publishes nothing and returns a DataFrame."""
