"""Column expressions for cleansing and validating values, using only Spark built-in functions."""
