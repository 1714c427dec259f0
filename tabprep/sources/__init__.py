"""Readers and writers: CSV files, CSV export lines and committed snapshots."""
