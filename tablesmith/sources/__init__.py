"""Readers and writers for files and tables, and the shared output and checkpoint locations."""
