"""Column expressions built from native Spark functions, avoiding Python UDF overhead."""
