"""Readers and writers for Parquet tables, text and JSON folders, databases and topics."""
