"""Data quality profiles, constraint checks and audits."""
