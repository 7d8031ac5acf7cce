"""Structured Streaming jobs: appointment change sync and CSV feed ingest."""
