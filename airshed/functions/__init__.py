"""Column expressions for missing values, UTC timestamps, string parsing and geospatial distances."""
