"""String expressions for parsing numbers and file names."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    expr,
    lit,
    regexp_replace,
    replace,
    substring_index,
    translate,
    when,
)

_INTEGER_PATTERN = r"^[+-]?\d+(\.0*)?\z"
_DECIMAL_OR_NAN_PATTERN = r"(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN)"


def parse_whole_number(text: Column) -> Column:
    """Parse a string like ``452`` or ``452.0`` as a bigint without precision loss. Return null if invalid."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    )


def are_decimals(texts: Column) -> Column:
    """Check that an array of single-line strings contains only decimal numbers, ``NaN`` and nulls.

    A cast is more lenient: it also accepts ``1d``, ``inf``, ``0x1p3`` and surrounding spaces.
    """
    return array_join(texts, "\n").rlike(
        rf"^(?:{_DECIMAL_OR_NAN_PATTERN}(?:\n|\z))*+\z"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_bom(col_name: str) -> Column:
    """Remove a leading byte order mark (BOM), which some editors add to files."""
    return expr(
        f"if(startswith({col_name}, '\ufeff'), substring({col_name}, 2), {col_name})"
    )


def file_stem(file_name: Column, suffix: str) -> Column:
    """Remove the trailing ``suffix`` from a file name."""
    return regexp_replace(file_name, re.escape(suffix) + r"\z", "")


def parse_area_name(file_name: Column) -> Column:
    """The area that a boundary file describes: ``mill_lane.geojson`` is ``mill lane``."""
    return replace(file_stem(file_name, ".geojson"), lit("_"), lit(" "))
