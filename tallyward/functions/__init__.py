"""Column expression helpers. They use only Spark built-in functions, so they are evaluated entirely in the JVM."""
