"""Column-level building blocks (text, hashes, tokens) and the SQL functions for specs."""
