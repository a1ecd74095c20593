"""Data profiling of the raw extracts, before any downstream tables are built."""
