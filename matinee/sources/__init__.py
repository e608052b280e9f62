"""Readers and writers for files, feeds, catalog tables and databases."""
