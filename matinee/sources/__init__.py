"""Data I/O for source tables, incoming CSV files and crash-safe output tables."""
