"""Readers and writers for the archive tables and the delivered JSON Lines and CSV files."""
