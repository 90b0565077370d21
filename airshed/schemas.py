"""Schemas of all input tables.

All timestamps are ``TIMESTAMP_NTZ`` in UTC, so results don't depend on the session time zone.
"""

# Station measures: gases, particulate matter (v = volatile, nv = non-volatile) and weather.
MEASURES = (
    "nox",
    "no2",
    "no",
    "pm10",
    "o3",
    "temperature",
    "nvpm10",
    "vpm10",
    "nvpm2_5",
    "vpm2_5",
    "pm2_5",
    "co",
    "rh",
    "pressure",
    "so2",
)

Schema = dict[str, str]
"""Mapping of column names to SQL types, in column order."""

_READING_BASE_FIELDS: Schema = {
    "reading_id": "bigint",
    "site_id": "bigint",
    "date_time": "timestamp_ntz",
}

RAW_READINGS: Schema = {
    "objectid2": "bigint",
    "date_time": "string",
    "site_id": "bigint",
    "objectid": "double",
    **dict.fromkeys(MEASURES, "double"),
}
CLEANED_READINGS: Schema = {**_READING_BASE_FIELDS, **dict.fromkeys(MEASURES, "double")}
READINGS: Schema = {**_READING_BASE_FIELDS, **dict.fromkeys(MEASURES, "float")}
READING_FEED: Schema = {
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    **READINGS,
}
EXPORT_FILES: Schema = {"file_name": "string", "csv_text": "string"}
STATIONS: Schema = {
    "site_id": "bigint",
    "station_name": "string",
    "latitude": "double",
    "longitude": "double",
}
CONSTITUENCIES: Schema = {"constituency_id": "bigint", "constituency_name": "string"}
BOUNDARY_FILES: Schema = {"file_name": "string", "edition": "int", "geojson": "string"}
MEASURE_DICTIONARY: Schema = {
    "measure": "string",
    "description": "string",
    "unit": "string",
}
STATION_VERSIONS: Schema = {
    "version_id": "bigint",
    "site_id": "bigint",
    "created_at": "timestamp_ntz",
    "station_name": "string",
    "constituency_id": "bigint",
    "latitude": "double",
    "longitude": "double",
}
CONSTITUENCY_VERSIONS: Schema = {
    "version_id": "bigint",
    "constituency_id": "bigint",
    "created_at": "timestamp_ntz",
    "constituency_name": "string",
}

TABLES: dict[str, Schema] = {
    "raw_readings": RAW_READINGS,
    "export_files": EXPORT_FILES,
    "readings": READINGS,
    "reading_feed": READING_FEED,
    "stations": STATIONS,
    "constituencies": CONSTITUENCIES,
    "boundary_files": BOUNDARY_FILES,
    "station_versions": STATION_VERSIONS,
    "constituency_versions": CONSTITUENCY_VERSIONS,
    "measure_dictionary": MEASURE_DICTIONARY,
}


def quoted(name: str) -> str:
    """Quote an identifier with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in schema.items())
