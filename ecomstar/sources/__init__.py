"""Readers and writers at the edges of the warehouse: Parquet staging tables, catalog tables,
CSV folders and the catalogue REST API."""
