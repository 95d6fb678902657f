"""Readers and writers for input tables, CSV exports and published tables."""
