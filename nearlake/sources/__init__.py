"""Readers and writers for tables, files and index packages."""
