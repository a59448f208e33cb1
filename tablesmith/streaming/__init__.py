"""Incremental file streams appended to folders with exactly-once progress."""
