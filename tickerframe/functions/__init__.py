"""Column expressions: each function returns a column that is computed inside the JVM."""
