"""Data I/O: table schemas, store tables, persisted results, CSV files and scratch space."""
