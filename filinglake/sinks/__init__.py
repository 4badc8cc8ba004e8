"""Writers for tables, views and landing files."""
