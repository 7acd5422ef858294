"""Column expressions built only from Spark's own functions (JVM side, code-generated)."""
