"""Column expressions (JVM-side) and the small per-row helpers used in Python workers."""
