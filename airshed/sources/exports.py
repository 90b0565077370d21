"""Read folders of CSV exports where each file has its own header and any line may be malformed.

Spark's CSV reader applies one header to all files in a folder. This module parses each line against its
own file's header, using only built-in expressions. Lines are distributed across tasks regardless of file size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    explode,
    expr,
    get,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    split,
    struct,
    when,
)

from airshed.functions.text import (
    are_decimals,
    ascii_lower,
    file_stem,
    parse_whole_number,
    strip_bom,
)
from airshed.functions.times import parse_utc
from airshed.operators.joins import join_dimension
from airshed.operators.sizing import cpu_bound_task_count, materialize_if_large
from airshed.schemas import CLEANED_READINGS, EXPORT_FILES, MEASURES, quoted
from airshed.sources.parquet import is_parquet, read_parquet, stream_parquet
from airshed.sources.texts import read_lines, stream_lines

_FILE_PATTERN = "*.csv"

# Lowercase export header names for the CLEANED_READINGS columns, in the same order.
_HEADER_COLUMNS = ("objectid2", "site_id", "date_time", *MEASURES)
_KEY_PARSERS = {
    "reading_id": parse_whole_number,
    "site_id": parse_whole_number,
    "date_time": parse_utc,
}

_BLOCK_LINES = 200


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of ``.csv`` files line by line, or a Parquet archive with one ``csv_text`` per file."""
    if is_parquet(path):
        return read_parquet(spark, path, EXPORT_FILES)
    return read_lines(spark, path, _FILE_PATTERN)


def stream_exports(
    spark: SparkSession, path: str, files_per_batch: int = 0
) -> DataFrame:
    """Stream the same input as ``read_exports``, processing each file once."""
    if is_parquet(path):
        return stream_parquet(spark, path, EXPORT_FILES, files_per_batch)
    return stream_lines(spark, path, _FILE_PATTERN, files_per_batch)


def parse_export_lines(exports: DataFrame) -> DataFrame:
    """Parse each data line into ``file_name`` and a typed reading, plus ``reason`` and ``line`` if invalid.

    Lines end with LF or CRLF, and empty lines are skipped. Columns are matched by header name, ignoring
    case and order. Missing columns, empty fields and ``NaN`` measures become null. A line is invalid if
    its field count differs from its header's, or a matched field can't be parsed as its column type.
    """
    lines = (
        _extract_archive_lines(exports)
        if "csv_text" in exports.columns
        else _extract_folder_lines(exports)
    )
    raw_values = col("texts")
    key_columns = {
        name: parse(raw_values[index])
        for index, (name, parse) in enumerate(_KEY_PARSERS.items())
    }
    # Parse the measures as one array; generated code for fifteen columns would be too large to compile.
    raw_measures = F.slice(raw_values, len(key_columns) + 1, len(MEASURES))
    measure_exprs = [
        f"nanvl(measures[{index}], null) AS {quoted(name)}"
        for index, name in enumerate(MEASURES)
    ]
    reason = when(~col("complete"), "wrong_field_count")
    for index, name in enumerate(key_columns):
        reason = reason.when(
            isnull(name) & raw_values[index].isNotNull(), f"unreadable_{name}"
        )
    reason = reason.when(~are_decimals(raw_measures), "unreadable_measure")
    return (
        lines.selectExpr("*", f"{_split_fields_sql('line')} AS fields")
        .selectExpr(
            "file_name",
            "line",
            "size(fields) = width AS complete",
            "transform(places, place -> nullif(get(fields, place), '')) AS texts",
        )
        .withColumns(
            {**key_columns, "measures": raw_measures.try_cast("array<double>")}
        )
        .withColumn("reason", reason)
        .selectExpr(
            "file_name",
            *key_columns,
            *measure_exprs,
            "reason",
            "if(reason IS NULL, null, line) AS line",
        )
    )


def select_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid readings from ``parse_export_lines``, each tagged with its ``file_stem``."""
    stem = file_stem(col("file_name"), ".csv")
    return lines.filter("reason IS NULL").select(
        stem.alias("file_stem"), *CLEANED_READINGS
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the rows to quarantine from ``parse_export_lines``: ``file_name``, ``reason`` and ``line``."""
    return lines.filter("reason IS NOT NULL").select("file_name", "reason", "line")


def _extract_archive_lines(archive_df: DataFrame) -> DataFrame:
    """Return each data ``line`` with its header layout, repartitioned in blocks of lines."""
    lines = array_remove(split(strip_bom("csv_text"), r"\r?\n"), "")
    split_df = archive_df.select("file_name", lines.alias("lines")).withColumn(
        "header", get("lines", 0)
    )
    return (
        _with_header_layout(split_df)
        .selectExpr(
            "file_name",
            "width",
            "places",
            "posexplode(slice(lines, 2, size(lines))) AS (line_no, line)",
        )
        .repartition(
            cpu_bound_task_count(archive_df),
            "file_name",
            expr(f"line_no DIV {_BLOCK_LINES}"),
        )
    )


def _extract_folder_lines(raw_lines: DataFrame) -> DataFrame:
    """Return each data ``line`` with its header layout, using a first pass to find the headers.

    A later pass may split the files differently, so headers are identified by content rather than
    position. If several lines in a file match the header, all but one are treated as data.
    """
    line_without_cr = expr(
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    )
    lines = raw_lines.withColumn("line", line_without_cr).filter("line != ''")
    headers = (
        lines.withColumn(
            "position", struct("block_start", monotonically_increasing_id())
        )
        .groupBy("file_name")
        .agg(min_by("line", "position").alias("header"))
    )
    layouts = materialize_if_large(
        _with_header_layout(headers.withColumn("first_line", col("header")))
    )
    joined = join_dimension(lines.select("file_name", "line"), layouts, ["file_name"])
    header_counts = (
        joined.filter("line = first_line")
        .groupBy(*joined.columns)
        .count()
        .filter("count > 1")
    )
    repeated_headers = header_counts.withColumn(
        "count", explode(sequence(lit(2), "count"))
    ).drop("count")
    return joined.filter("line != first_line").union(repeated_headers)


def _with_header_layout(df: DataFrame) -> DataFrame:
    """Replace ``header`` with ``width`` (field count) and ``places`` (expected column indices, -1 if missing)."""
    indices_sql = ", ".join(
        f"int(array_position(headings, '{name}')) - 1" for name in _HEADER_COLUMNS
    )
    return (
        df.withColumn("header", ascii_lower(col("header")))
        .selectExpr("* EXCEPT (header)", f"{_split_fields_sql('header')} AS headings")
        .selectExpr(
            "* EXCEPT (headings)",
            "size(headings) AS width",
            f"array({indices_sql}) AS places",
        )
    )


def _split_fields_sql(column: str) -> str:
    """Build SQL to split a CSV line and unquote its fields. Most lines have no quotes and need only a split."""
    quoted_field_pattern = r'"(?:[^"]++|"")*+"'
    return f"""if(contains({column}, '"'),
        transform(regexp_extract_all(concat({column}, ','), r'({quoted_field_pattern}|[^,]*+),', 1),
                  field -> if(field LIKE '"%"', replace(substring(field, 2, length(field) - 2), '""', '"'), field)),
        split({column}, ','))"""
