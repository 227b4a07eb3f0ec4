"""Continuous ingestion of landing inventory files."""
