"""Column expressions: each function takes columns and returns a column, and all of them run in the JVM."""
