"""Typed readers, ingestion, change-feed merges and file export."""
