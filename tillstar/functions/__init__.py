"""Column expressions for retail data. All use built-in Spark functions, with no Python UDFs."""
