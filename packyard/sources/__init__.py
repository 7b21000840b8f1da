"""Parquet and JDBC I/O for reading extracts and writing tables."""
