"""Column expressions and small aggregation helpers built from Spark built-ins."""
