"""Readers for raw tables, the paginated API and landing folders."""
