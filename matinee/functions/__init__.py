"""Column expressions. All run in the JVM, and take column names or SQL expressions as arguments."""
