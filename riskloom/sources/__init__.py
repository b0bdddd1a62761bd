"""I/O for input tables, working directories and output datasets."""
