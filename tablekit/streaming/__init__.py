"""Structured Streaming jobs that can be restarted at any point without data loss or duplicates."""
