"""Detect PII and candidate identifiers in text using only built-in Spark expressions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    desc,
    forall,
    inline,
    isnotnull,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from airshed.llm.corpus import bind_once, document_join_key

_CONTEXT_CHARS = 48


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    checksum = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(length(_extract_digits(value)).between(14, 19), checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


class PiiDetector(NamedTuple):
    """A regex whose leftmost non-overlapping matches are kept if they pass the ``valid`` check."""

    kind: str | None
    pattern: str
    valid: Callable[[Column], Column] = isnotnull


# The lookbehinds and possessive quantifiers don't change what matches. They keep matching linear in
# the text length and prevent JVM stack overflows.
BASE_DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PiiDetector("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    PiiDetector("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    PiiDetector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)
_ACCESS_KEY_PATTERN = r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])"
_ASSIGNED_SECRET_PATTERN = r"""(?<=[=: "'])(?=[A-Za-z/+_-]*+[0-9])(?<=(?i:password|secret|token|api_key) ?[=:] ?["']?)[\w/+-]{8,}+"""
_DIGIT_GROUPS_PATTERN = r"\(?[0-9][0-9 ().-]{4,}[0-9](?![\w@])"
_IDENTIFIER_PATTERN = r"(?=[A-Za-z_.%+/-]*+[0-9@])[\w@.%+/-]{5,}\w"
DETECTORS = (
    *BASE_DETECTORS,
    # The base patterns greedily consume an adjacent number and then fail validation. These are bounded.
    PiiDetector(
        "card",
        r"[0-9](?<![0-9]{2})(?:[0-9]{13,18}+|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])",
        _is_card,
    ),
    PiiDetector(
        "phone", r"\+[0-9]{1,3} ?\([0-9]{2,4}\) ?[0-9]{3,4}[ -][0-9]{4}(?![0-9])"
    ),
    PiiDetector("secret", f"{_ACCESS_KEY_PATTERN}|{_ASSIGNED_SECRET_PATTERN}"),
    PiiDetector(
        None, rf"(?<![\w@.%+/-])(?:{_DIGIT_GROUPS_PATTERN}|{_IDENTIFIER_PATTERN})"
    ),
)
PII_KINDS = [detector.kind for detector in DETECTORS if detector.kind]
_PREFILTER_PATTERN = "[0-9@]|AKIA"


def find_mentions(documents: DataFrame) -> DataFrame:
    """Return one row per mention with its document ``key``, ``value``, and ``before`` and ``after`` context.

    ``start`` and ``end`` are code point offsets; ``byte_start`` and ``byte_end`` are UTF-8 byte offsets.
    A seed is a mention recognized by its format and has a ``kind``. ``is_base`` marks seeds from
    ``BASE_DETECTORS``; other seeds are dropped if contained in a base seed of the same kind. All other
    mentions are candidates: digit groups, or tokens containing a digit or ``@``, that overlap no seed.
    Only the mentions are shuffled, partitioned by document.
    """
    texts = documents.filter(col("text").rlike(_PREFILTER_PATTERN)).select(
        document_join_key().alias("key"), "text"
    )
    all_matches = concat(
        *[_extract_matches(i, detector) for i, detector in enumerate(DETECTORS)]
    )
    matches = texts.select("key", inline(all_matches)).repartition("key").distinct()

    match_window = Window.partitionBy("key", "finder").orderBy("turn")
    end = F.sum(col("gap") + length("value")).over(match_window)
    byte_end = F.sum(col("byte_gap") + octet_length("value")).over(match_window)
    valid_matches = matches.withColumns({"end": end, "byte_end": byte_end}).filter(
        "valid"
    )
    mentions = valid_matches.selectExpr(
        "*",
        "end - length(value) AS start",
        "byte_end - octet_length(value) AS byte_start",
    )

    is_seed = col("kind").isNotNull()
    doc_window = Window.partitionBy("key")
    prev_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = (prev_seed_end > col("start")) | (next_seed_start < col("end"))
    is_base = col("finder") < len(BASE_DETECTORS)
    base_end = F.max(when(is_base, col("end"))).over(
        Window.partitionBy("key", "kind").orderBy("start")
    )
    is_redundant = (
        when(~is_seed, overlaps_seed)
        .when(~is_base, base_end >= col("end"))
        .eqNullSafe(True)
    )
    deduplicated = mentions.withColumns(
        {"is_base": is_base, "redundant": is_redundant}
    ).filter("NOT redundant")
    return deduplicated.drop("finder", "turn", "valid", "gap", "byte_gap", "redundant")


def _extract_matches(detector_id: int, detector: PiiDetector) -> Column:
    """Extract each match with the length of the preceding ``gap``, since Spark doesn't return match offsets."""

    def build_match_array(values: Column, gaps: Column) -> Column:
        def build_match_struct(value: Column, index: Column) -> Column:
            fields = {
                "finder": lit(detector_id),
                "turn": index,
                "kind": lit(detector.kind).cast("string"),
                "value": value,
                "valid": detector.valid(value),
                "gap": length(gaps[index]),
                "byte_gap": octet_length(gaps[index]),
                "before": right(gaps[index], lit(_CONTEXT_CHARS)),
                "after": left(gaps[index + 1], lit(_CONTEXT_CHARS)),
            }
            return struct(*[field.alias(name) for name, field in fields.items()])

        return transform(values, build_match_struct)

    def with_gaps(values: Column) -> Column:
        return bind_once(
            when(size(values) > 0, split("text", detector.pattern)),
            lambda gaps: build_match_array(values, gaps),
        )

    return bind_once(regexp_extract_all("text", lit(detector.pattern), 0), with_gaps)
