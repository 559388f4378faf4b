"""Structured Streaming ingestion of arriving scan and export files."""
