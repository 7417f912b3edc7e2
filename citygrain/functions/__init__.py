"""Column expression helpers that take columns, return a column and are evaluated entirely in the JVM."""
