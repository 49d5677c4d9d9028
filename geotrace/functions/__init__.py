"""Column expressions shared by the operators: time buckets, geometry, text."""
