"""Readers and writers for input tables, delivered files, CSV exchange and published tables."""
