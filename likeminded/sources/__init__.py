"""Readers and writers for input tables, CSV files, raw text lines and persisted tables."""
