"""Audit reports on ingestion, data quality and reconciliation."""
