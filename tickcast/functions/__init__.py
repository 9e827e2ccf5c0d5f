"""Column expressions built from native Spark functions. A ``str`` argument is a column name or a SQL expression."""
