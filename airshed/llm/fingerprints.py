"""FracMinHash sketches, which keep every shingle hash in the lowest fraction of the hash range.

Unlike a fixed-size sketch, a FracMinHash sketch grows with its text, and all texts are sampled at the
same rate. The sketch of a union is therefore the union of the sketches, and the fraction of a short
text's sketch found in a long text's sketch estimates containment (Irber et al., "Lightweight
compositional analysis of metagenomes with FracMinHash", 2022). Uses only built-in Spark expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    col,
    concat,
    count,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from airshed.llm.corpus import WORD_PATTERN, bind_once, text_or_empty
from airshed.operators.joins import join_dimension

SKETCH_FRACTION = 1 / 4
SHINGLE_WORDS = 5

_MAX_HASH = (1 << 63) - 1


def build_sketch(
    text: Column | str,
    fraction: float = SKETCH_FRACTION,
    shingle_size: int = SHINGLE_WORDS,
) -> Column:
    """Return the sorted, distinct shingle hashes that fall within the sampling threshold.

    A shingle is ``shingle_size`` consecutive lowercased words; a shorter text forms a single shingle.
    Null texts and texts without words produce an empty sketch.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}.")
    threshold = min(int(fraction * _MAX_HASH), _MAX_HASH)

    def sample_shingle_hashes(word_hashes: Column) -> Column:
        def hash_shingle(_: Column, start: Column) -> Column:
            return xxhash64(
                *[get(word_hashes, start + i) for i in range(shingle_size)]
            ).bitwiseAND(_MAX_HASH)

        starts = F.slice(
            word_hashes, 1, greatest(size(word_hashes) - shingle_size + 1, lit(1))
        )
        return F.filter(
            transform(starts, hash_shingle), lambda value: value <= threshold
        )

    words = regexp_extract_all(lower(text_or_empty(text)), lit(WORD_PATTERN), 0)
    return sort_array(
        array_distinct(
            bind_once(
                transform(words, lambda word: xxhash64(word)), sample_shingle_hashes
            )
        )
    )


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the query's shingles found in the reference; 0 for an empty sketch."""
    return size(array_intersect(query, reference)) / greatest(size(query), lit(1))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; 0 if both are empty."""
    total_size = size(left) + size(right)
    return bind_once(
        size(array_intersect(left, right)),
        lambda overlap: overlap / greatest(total_size - overlap, lit(1)),
    )


def fingerprint(hashes: Column, text: Column | str) -> Column:
    """Serialize a sketch as comma-separated hexadecimal hashes.

    An empty sketch falls back to ``=`` plus a hash of the full text, so very short texts don't collide.
    """
    serialized = array_join(transform(hashes, lambda value: F.hex(value)), ",")
    return when(size(hashes) > 0, serialized).otherwise(
        concat(lit("="), F.hex(xxhash64(text_or_empty(text))))
    )


def sketch_documents(
    documents: DataFrame,
    fraction: float = SKETCH_FRACTION,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``keep_cols`` and a ``sketch`` of the full text for each row.

    Rows are processed independently, so null ids and duplicates pass through. Empty input returns no rows.
    """
    return documents.select(
        "doc_id", *keep_cols, build_sketch("text", fraction).alias("sketch")
    )


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str],
    keep_cols: Sequence[Column | str] = ("doc_id",),
    fraction: float = SKETCH_FRACTION,
) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``other_cols``, such as its revisions.

    Returns ``keep_cols``, the text's ``fingerprint``, and a struct named after each compared column. The
    struct holds that column's ``fingerprint``, the Jaccard similarity (``likeness``), and the containment
    of ``text`` in that column (``contained``). Both scores are 1 when the fingerprints are equal.
    Null texts are treated as empty, and any remaining columns are ignored.
    """
    text_cols = ["text", *other_cols]
    sketches = df.select(
        struct(*keep_cols).alias("carried"),
        *[
            _build_sketch_summary(name, fraction).alias(f"text_{i}")
            for i, name in enumerate(text_cols)
        ],
    )
    base = col("text_0")

    def compare_with_base(other: Column) -> Column:
        if_equal = when(base["fingerprint"] == other["fingerprint"], 1.0)
        return struct(
            other["fingerprint"].alias("fingerprint"),
            if_equal.otherwise(estimate_jaccard(base["sketch"], other["sketch"])).alias(
                "likeness"
            ),
            if_equal.otherwise(
                estimate_containment(base["sketch"], other["sketch"])
            ).alias("contained"),
        )

    comparisons = [
        compare_with_base(col(f"text_{i}")).alias(name)
        for i, name in enumerate(other_cols, 1)
    ]
    return sketches.select(
        "carried.*", base["fingerprint"].alias("fingerprint"), *comparisons
    )


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Union the sketches in each group. Returns one row per ``hash``, since a merged sketch is unbounded in size."""
    return (
        sketches.select(*group_cols, _explode_hashes())
        .filter("hash IS NOT NULL")
        .distinct()
    )


def estimate_containment_in_merged(sketches: DataFrame, merged: DataFrame) -> DataFrame:
    """Return ``n_hashes`` and the estimated fraction ``contained`` in a merged sketch for each ``doc_id``.

    Rows with the same id, including null, are combined into a single document.
    """
    reference_hashes = merged.select("hash").distinct().withColumn("known", lit(True))
    doc_hashes = sketches.select("doc_id", _explode_hashes()).distinct()
    containment = count("known") / greatest(count("hash"), lit(1))
    joined = join_dimension(doc_hashes, reference_hashes, ["hash"], "left")
    return joined.groupBy("doc_id").agg(
        count("hash").alias("n_hashes"), containment.alias("contained")
    )


def _build_sketch_summary(text_col: str, fraction: float) -> Column:
    def build_struct(hashes: Column) -> Column:
        return struct(
            hashes.alias("sketch"), fingerprint(hashes, text_col).alias("fingerprint")
        )

    return bind_once(build_sketch(text_col, fraction), build_struct)


def _explode_hashes() -> Column:
    """Explode sketches into hashes. A plain ``explode`` would recompute every sketch to filter out empty ones."""
    return explode_outer("sketch").alias("hash")
