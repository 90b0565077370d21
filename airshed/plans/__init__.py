"""Batch jobs that write tables: cleaning, station assignment, full loads and merges."""
