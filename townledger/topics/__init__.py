"""One module per warehouse subject area.

Each module starts with its transformations, which take and return DataFrames and publish nothing,
and ends with its jobs, which take ``(spark, landing, settings)``, read the feeds and publish. The
matching ``*_sql`` module provides independent DuckDB reference queries for the tests.
"""
