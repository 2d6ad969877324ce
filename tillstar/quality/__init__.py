"""Data quality checks that report invalid data and records dropped by cleaning."""
