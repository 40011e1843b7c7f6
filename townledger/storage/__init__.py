"""Table storage in plain Parquet directories, with separate write and publish steps."""
