"""Column expression helpers that take and return columns, using only built-in Spark functions."""
