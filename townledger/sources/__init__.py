"""Readers that parse landed feeds (flat tables, JSON pages, CSV files) into DataFrames."""
