"""Batch jobs that write tables: landing, building, publishing, reporting and merging."""
