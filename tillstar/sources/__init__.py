"""Readers for folders, databases, card documents, the store service, CSV and JSON."""
