"""Parquet sinks that support incremental updates and recover from a failure at any point."""
