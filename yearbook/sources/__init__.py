"""Readers and writers for the paginated source API, raw snapshots, Parquet tables and the catalog."""
