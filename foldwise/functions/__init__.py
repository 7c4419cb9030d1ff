"""Column expressions and constants shared by the operators. All are Spark built-ins."""
