"""Batch jobs that take caller-supplied DataFrames, directory paths or database settings."""
