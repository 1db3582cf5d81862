"""Column expressions that use only Spark built-in functions and return null for invalid input."""
