"""Data-quality checks that span several tables."""
