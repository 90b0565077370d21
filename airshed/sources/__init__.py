"""Readers and writers: CSV, GeoJSON, Parquet, catalog tables and relational databases."""
