"""Read and write CSV tables whose files all share one schema.

A value that doesn't match its column type fails the job. Use ``airshed.sources.exports`` for files
with differing headers or malformed lines that should be quarantined.

Name lists are read with ``free_text``, which allows line breaks in quoted fields and treats ``""`` as an
empty string rather than null. Files aren't splittable in this mode, so it isn't used for readings.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from airshed.functions.text import parse_whole_number
from airshed.functions.times import parse_utc
from airshed.schemas import Schema, to_ddl
from airshed.sources.files import check_replaceable

# RFC 4180: UTF-8, embedded quotes doubled, whitespace preserved.
_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An unquoted empty field is always null. A nullValue that never occurs keeps "" as an empty string.
_FREE_TEXT_OPTIONS = {"multiLine": True, "nullValue": "\uffff"}

# Spark's CSV reader rejects 452.0 as an id and can't apply a UTC offset to a TIMESTAMP_NTZ.
_CUSTOM_PARSERS = {"bigint": parse_whole_number, "timestamp_ntz": parse_utc}


def read_csv_with_header(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    aliases: Mapping[str, str] | None = None,
    free_text: bool = False,
) -> DataFrame:
    """Read a CSV file or folder, matching the header to ``schema`` by name, ignoring case and order.

    Missing columns are null and extra columns are ignored. ``aliases`` maps alternative header
    names to columns. Without a schema, types are inferred at the cost of a second pass.
    """
    if schema is None:
        return _build_reader(spark, free_text).csv(
            path, header=True, enforceSchema=False, inferSchema=True
        )
    header = _build_reader(spark, free_text).csv(path, header=True).columns
    renames = {
        raw_name: (aliases or {}).get(raw_name.lower(), raw_name.lower())
        for raw_name in header
    }
    if header and schema.keys().isdisjoint(renames.values()):
        raise ValueError(f"The header of {path} names none of: {', '.join(schema)}.")
    fields = _reader_schema(
        {raw_name: schema.get(name, "string") for raw_name, name in renames.items()}
        or schema,
        free_text,
    )
    parsed_df = (
        _build_reader(spark, free_text)
        .schema(to_ddl(fields))
        .csv(path, header=True, enforceSchema=False)
    )
    return _cast_to_schema(parsed_df.withColumnsRenamed(renames), schema)


def read_headerless_csv(
    spark: SparkSession, path: str, schema: Schema, free_text: bool = False
) -> DataFrame:
    """Read a headerless CSV file or folder, matching fields to ``schema`` by position."""
    return _cast_to_schema(
        _build_reader(spark, free_text)
        .schema(to_ddl(_reader_schema(schema, free_text)))
        .csv(path),
        schema,
    )


def write_csv(frame: DataFrame, path: str, header: bool = True) -> None:
    """Overwrite ``path`` with CSV files, writing numbers at full precision and timestamps in UTC."""
    check_replaceable(frame.sparkSession, path)
    string_casts = {
        name: col(name).cast("string")
        for name, dtype in frame.dtypes
        if dtype == "timestamp_ntz"
    }
    frame.withColumns(string_casts).write.mode("overwrite").options(**_DIALECT).csv(
        path, header=header
    )


def _build_reader(spark: SparkSession, free_text: bool) -> DataFrameReader:
    return spark.read.options(
        **_DIALECT, **(_FREE_TEXT_OPTIONS if free_text else {}), mode="FAILFAST"
    )


def _reader_schema(schema: Schema, free_text: bool) -> Schema:
    """Return the read schema, preferring native parsing as it is several times faster than casting strings."""
    return {
        name: "string" if free_text or dtype in _CUSTOM_PARSERS else dtype
        for name, dtype in schema.items()
    }


def _cast_to_schema(parsed_df: DataFrame, schema: Schema) -> DataFrame:
    source_types = dict(parsed_df.dtypes)

    def cast_column(name: str, sql_type: str) -> Column | str:
        if name not in source_types:
            return lit(None).cast(sql_type).alias(name)
        if source_types[name] == sql_type:
            return name
        raw_value = col(name)
        value = (
            _CUSTOM_PARSERS[sql_type](raw_value)
            if sql_type in _CUSTOM_PARSERS
            else raw_value.try_cast(sql_type)
        )
        parse_error = raise_error(concat(lit(f"Unreadable {name}: "), raw_value))
        return coalesce(value, when(raw_value != "", parse_error)).alias(name)

    return parsed_df.select(
        *[cast_column(name, sql_type) for name, sql_type in schema.items()]
    )
