"""Analytical reports on the stored readings, implemented as DataFrame transformations."""
