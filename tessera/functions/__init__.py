"""Column expressions built from Spark's own SQL functions."""
