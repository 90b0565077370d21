"""Structured Streaming jobs that incrementally update tables from live messages and landing files."""
