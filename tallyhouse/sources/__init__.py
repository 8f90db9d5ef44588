"""Readers and writers for tables and delivered files."""
