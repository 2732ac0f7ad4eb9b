"""Column expressions. All use only Spark's built-in functions and run inside the JVM."""
