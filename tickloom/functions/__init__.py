"""Column expressions built from native Spark functions, usable in both batch and streaming queries."""
