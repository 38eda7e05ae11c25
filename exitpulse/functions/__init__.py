"""Column expressions shared by the operators: case folding and time buckets."""
