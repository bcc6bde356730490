"""Column-level functions: scalar expressions built from Spark's native functions."""
