"""Column expressions that operate on a single script, payload or name, using only Spark built-in functions."""
