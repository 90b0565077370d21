"""Readers for a sensor network's source files. Each also accepts a Parquet table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airshed import schemas
from airshed.defaults import INITIAL_BOUNDARY_EDITION
from airshed.operators.reshape import union_by_name
from airshed.sources import files
from airshed.sources.boundaries import read_boundary_folder
from airshed.sources.delimited import read_csv_with_header, read_headerless_csv
from airshed.sources.parquet import is_parquet, read_parquet, table_path

# The constituency source file has the name column before the id.
CONSTITUENCY_LIST: schemas.Schema = {
    "constituency_name": "string",
    "constituency_id": "bigint",
}


def read_raw_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive export (CSV with a header), leaving timestamps as strings."""
    if is_parquet(path):
        return read_parquet(spark, path, schemas.RAW_READINGS)
    return read_csv_with_header(spark, path, schemas.RAW_READINGS)


def read_cleaned_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read the cleaning job's output (CSV with a header)."""
    if is_parquet(path):
        return read_parquet(spark, path, schemas.CLEANED_READINGS)
    return read_csv_with_header(spark, path, schemas.CLEANED_READINGS)


def read_station_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless CSV of site id, name, latitude and longitude."""
    if is_parquet(path):
        return read_parquet(spark, path, schemas.STATIONS)
    return read_headerless_csv(spark, path, schemas.STATIONS, free_text=True)


def read_constituency_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless CSV of constituency name and id."""
    if is_parquet(path):
        return read_parquet(spark, path, schemas.CONSTITUENCIES)
    return read_headerless_csv(spark, path, CONSTITUENCY_LIST, free_text=True).select(
        *schemas.CONSTITUENCIES
    )


def read_measure_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 CSV with the header columns ``measure``, ``description`` (or ``desc``) and ``unit``."""
    if is_parquet(path):
        return read_parquet(spark, path, schemas.MEASURE_DICTIONARY)
    return read_csv_with_header(
        spark, path, schemas.MEASURE_DICTIONARY, {"desc": "description"}, free_text=True
    )


def read_boundary_edition(spark: SparkSession, path: str, edition: int) -> DataFrame:
    """Read one boundary edition from a GeoJSON folder or a Parquet archive, for station assignment.

    Zero-byte files in a folder contain no polygons and are skipped.
    """
    if is_parquet(path):
        return read_parquet(spark, path, schemas.BOUNDARY_FILES).filter(
            col("edition") == edition
        )
    return read_boundary_folder(spark, path, edition, with_empty=False)


def read_all_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Read all editions from per-edition GeoJSON subfolders, such as ``2010``, or from a Parquet archive."""
    if is_parquet(path):
        return read_parquet(spark, path, schemas.BOUNDARY_FILES)
    editions = [name for name in files.list_names(spark, path) if name.isdecimal()]
    if not editions:
        raise FileNotFoundError(
            f"{path} has no subfolder that is named after an edition."
        )
    return union_by_name(
        read_boundary_folder(spark, f"{path}/{name}", int(name)) for name in editions
    )


@dataclass(frozen=True)
class NetworkFiles:
    """Paths to the input files used to assign stations to constituencies."""

    stations: str
    constituencies: str
    boundaries: str
    edition: int = INITIAL_BOUNDARY_EDITION

    @classmethod
    def in_data_folder(
        cls, data_dir: str, edition: int = INITIAL_BOUNDARY_EDITION
    ) -> "NetworkFiles":
        """Build an instance pointing to the Parquet tables in ``data_dir``."""
        paths = [
            table_path(data_dir, name)
            for name in ("stations", "constituencies", "boundary_files")
        ]
        return cls(*paths, edition)

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the stations, the constituencies and the edition's boundary files."""
        return (
            read_station_list(spark, self.stations),
            read_constituency_list(spark, self.constituencies),
            read_boundary_edition(spark, self.boundaries, self.edition),
        )
