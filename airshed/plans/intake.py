"""Ingest source files into Parquet tables."""

from pyspark.sql import DataFrame

from airshed.sources.boundaries import describe_boundaries, parse_polygons
from airshed.sources.exports import bad_lines, select_valid_lines, parse_export_lines
from airshed.sources.parquet import write_parquet


def ingest_exports(exports: DataFrame, output: str) -> DataFrame:
    """Parse CSV exports into ``<output>/lines`` and copy invalid lines to ``<output>/quarantine``.

    Returns the valid lines as readings.
    """
    lines = write_parquet(parse_export_lines(exports), f"{output}/lines")
    write_parquet(bad_lines(lines), f"{output}/quarantine")
    return select_valid_lines(lines)


def ingest_boundaries(boundary_files: DataFrame, output: str) -> DataFrame:
    """Parse GeoJSON files into one polygon table at ``output`` and return a per-file summary."""
    return describe_boundaries(
        boundary_files, write_parquet(parse_polygons(boundary_files), output)
    )
