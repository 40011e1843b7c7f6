"""Column expressions for parsing and cleaning raw values, using Spark built-ins only (no UDFs)."""
