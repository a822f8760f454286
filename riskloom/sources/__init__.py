"""I/O for input tables, job outputs and intermediate tables."""
