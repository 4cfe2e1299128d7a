"""Column expressions built from Spark SQL functions; none depends on the session time zone."""
