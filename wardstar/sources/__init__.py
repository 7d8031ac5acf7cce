"""Readers and writers: raw feed tables, delivered CSV lines and CSV exports."""
