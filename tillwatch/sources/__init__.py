"""Readers and writers for Parquet directories, catalog tables, databases, CSV files and topics."""
