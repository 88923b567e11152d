"""Column expressions for dates, money and JSON text, using only Spark built-in functions."""
