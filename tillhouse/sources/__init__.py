"""I/O for input datasets, CSV files and scratch storage."""
