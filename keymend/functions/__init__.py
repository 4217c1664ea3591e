"""Column functions. All use native Spark expressions, so rows stay in the JVM."""
