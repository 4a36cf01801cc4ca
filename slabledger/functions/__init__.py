"""Column expressions: each takes columns and returns a column, using built-in functions only."""
